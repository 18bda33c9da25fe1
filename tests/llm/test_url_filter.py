import random
import re

from shoplens.llm.url_filter import SOFT_TERMS, STRICT_TERMS, judge_urls, listed_terms

CASES = {
    "https://shop.example.com/en/1?x=/fr/": ("shop.example.com", "/en/1", "example.com/en/", "block"),
    "https://WWW.Example.com/en/1#a/b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://notexample.com/EN/": ("notexample.com", "/EN/", "com/", "allow"),
    "http://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
    "http://a.net/de/porn": ("a.net", "/de/porn", None, "block"),
    "http://a.net/de/popcorn-casino": ("a.net", "/de/popcorn-casino", None, "allow"),
    "http://a.net/poker/casino": ("a.net", "/poker/casino", None, "block"),
    "http://a.net/poker/poker": ("a.net", "/poker/poker", None, "allow"),
    "http://essex.net/sexy-nudes": ("essex.net", "/sexy-nudes", None, "allow"),
    "http://a.com?porn": ("a.com", "", None, "block"),
    "no address": ("", "", None, "allow"),
    "://x.net/es/a://b": ("x.net", "/es/a://b", "net/es/", "block"),
    "xxx": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_judges_each_address(spark):
    rows = list(enumerate(CASES)) + [(None, "http://a.com/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    found = {row.page_id: tuple(row)[1:5] for row in judge_urls(pages).collect()}
    assert found.pop(None) == ("a.com", "/", "com/", "allow")
    assert found == dict(enumerate(CASES.values()))


def test_takes_an_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/porn")], "page_id long, url string")
    assert judge_urls(pages.limit(0)).collect() == []
    row = judge_urls(pages, rules=(), strict=(), soft=()).first()
    assert (row.rule, row.verdict, row.strict_hits) == (None, "allow", 0)


def test_terms_equal_looking_for_each_one(spark):
    rng = random.Random(2)
    parts = [*rng.sample(STRICT_TERMS, 4), *rng.sample(SOFT_TERMS, 12), "garden", "x", "-", "-", "/", ".", "_", "é", "7"]
    urls = ["http://a.org/" + "".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def hits(url, terms):
        return sum(bool(re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", url)) for term in terms)

    for row in judge_urls(pages, rules=()).collect():
        strict, soft = (hits(urls[row.page_id], terms) for terms in (STRICT_TERMS, SOFT_TERMS))
        assert (row.strict_hits, row.soft_hits, row.verdict) == (strict, soft, "block" if strict or soft > 1 else "allow")


def test_terms_from_a_table(spark):
    rows = [("Gambling", True), ("gambling", None), ("loans", False), ("", True), (None, True), ("cash", None)]
    strict, soft = listed_terms(spark.createDataFrame(rows, "term string, strict boolean"))
    assert (strict, soft) == (["gambling"], ["cash", "loans"])
    pages = spark.createDataFrame([(1, "http://a.org/gambling"), (2, "http://a.org/cash"), (3, "http://a.org/cash-loans")], "page_id long, url string")
    assert [row.verdict for row in judge_urls(pages, strict=strict, soft=soft).orderBy("page_id").collect()] == ["block", "allow", "block"]
