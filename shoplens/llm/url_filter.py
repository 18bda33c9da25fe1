"""Page addresses judged by site rules and by a weighted vocabulary.

A rule names a host and a path, and holds for that host and its subdomains. Where no rule
fits, the address is searched for listed terms: one strict term or several different soft
terms reject it. A term counts only where no letter or digit touches it, so that the
address of a town is not taken for one of the words inside its name.

Defined cases: a null address, or one without ``://``, has an empty host and path; terms are
still looked for in what there is. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

ALLOW, BLOCK = "allow", "block"

#: Each is enough to reject an address. Those of the first row are used in many languages;
#: English, German, French and Spanish ones follow.
STRICT_TERMS = (
    "porn", "porno", "pornos", "xxx", "hentai", "xnxx",
    "camgirls", "escorts", "bestiality",
    "sexkontakte", "hurenkartei",
    "pornographique", "sexfriend",
    "pornografia", "putas",
)
#: Each is harmless alone; several different ones reject an address. Languages as above.
SOFT_TERMS = (
    "sex", "sexy", "webcam", "casino", "poker", "jackpot", "viagra", "cialis", "torrent", "warez",
    "adult", "nude", "naked", "erotic", "fetish", "escort", "dating", "betting", "slots", "pills", "payday", "crack", "keygen",
    "erotik", "nackt", "fetisch", "sportwetten", "spielautomaten", "potenzmittel", "sofortkredit",
    "erotique", "nue", "rencontres", "paris-sportifs", "machines-a-sous", "voyance",
    "erotico", "desnuda", "citas", "apuestas", "tragaperras", "prestamos",
)


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for every address on ``host`` or below it whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def term_hits(strict: Sequence[str], soft: Sequence[str]):
    """A pandas UDF: ``strict_hits`` and the number of different ``soft_hits`` of an address."""
    weights = {term: False for term in soft} | {term: True for term in strict}

    def count(machine: ahocorasick.Automaton | None, url: str | None) -> tuple[int, int]:
        found: set[str] = set()
        url = (url or "").lower()
        for last, term in machine.iter(url) if machine else ():
            before, after = url[last - len(term) : last - len(term) + 1], url[last + 1 : last + 2]
            if last + 1 == len(term):
                before = ""
            if not before.isalnum() and not after.isalnum():
                found.add(term)
        strict_hits = sum(weights[term] for term in found)
        return strict_hits, len(found) - strict_hits

    @pandas_udf("strict_hits int, soft_hits int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = ahocorasick.Automaton() if weights else None
        for term in weights:
            machine.add_word(term, term)
        if machine:
            machine.make_automaton()
        for urls in batches:
            counted = [count(machine, url) for url in urls]
            yield pd.DataFrame(counted, columns=["strict_hits", "soft_hits"])

    return hits


def _host_and_path(url: Column) -> tuple[Column, Column]:
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _fitting_rule(rules: Sequence[SiteRule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``, else null."""
    chosen = None
    for rule in sorted(rules, key=lambda rule: len(rule.name), reverse=True):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        fits = on_host & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if chosen is None else chosen


def listed_terms(terms: DataFrame, term_col: str = "term", strict_col: str = "strict") -> tuple[list[str], list[str]]:
    """Strict and soft terms of a table, to be handed to ``judge_urls``.

    Terms are compared in lower case. One that is listed several times is strict if any row says
    so; null and empty terms are left out. The table is a word list that every task gets whole.
    """
    rows = terms.select(F.lower(term_col).alias("term"), F.col(strict_col).cast("boolean").alias("strict"))
    rows = rows.where("term != ''").groupBy("term").agg(F.coalesce(F.bool_or("strict"), F.lit(False)).alias("strict"))
    found = rows.orderBy("term").collect()
    return [row.term for row in found if row.strict], [row.term for row in found if not row.strict]


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[SiteRule] = SITE_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, strict_hits, soft_hits``.

    ``verdict`` is that of the longest fitting rule; without one, ``block`` if the address
    holds a strict term or at least ``soft_limit`` different soft terms, else ``allow``.
    """
    host, path = _host_and_path(F.col("url"))
    judged = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .withColumns({"host": host, "path": path, "hits": term_hits(strict, soft)("url")})
        .withColumn("fitting", _fitting_rule(rules, F.col("host"), F.col("path")))
    )
    rejected = (F.col("hits.strict_hits") > 0) | (F.col("hits.soft_hits") >= soft_limit)
    return judged.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", F.when(rejected, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "hits.strict_hits",
        "hits.soft_hits",
    )
