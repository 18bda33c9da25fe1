import random
import string

import pytest

from shoplens.llm import near_copies as module
from shoplens.llm.components import components
from shoplens.llm.near_copies import drop_near_copies, near_copies
from tests.llm.samples import SCHEMA, documents

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = (text or "").translate(FOLD).encode().split()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def smallest_reachable(nodes, links):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected(rows, width, percent):
    """All pairs of documents compared on their full sets."""
    sets = {row[0]: shingles(row[1], width) for row in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(sets, links)
    return {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def chain(count, rng):
    """Made-up near copies, each a small change of an earlier one."""
    texts = [[rng.choice(string.ascii_lowercase) + str(rng.randrange(90)) for _ in range(100)]]
    for _ in range(count - 1):
        text = list(rng.choice(texts[-20:]))
        for _ in range(rng.choice([1, 2, 6])):
            text[rng.randrange(100)] = f"new{rng.randrange(9999)}"
        texts.append(text)
    return [(10_000 + i, " ".join(text), "en", "s", 1) for i, text in enumerate(rng.sample(texts, count))]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 512), (5, 80, 8)])
def test_finds_the_groups_that_comparing_all_pairs_finds(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rows = documents(6) + chain(60, random.Random(1))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_copies(docs, width=width, percent=percent).collect()
    assert {tuple(row) for row in found} == expected(rows, width, percent) and len(found) == len(rows)


def test_keeps_one_document_of_each_group_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (9, text + " end"), (9, text + " end"), (None, text), (None, None), (1, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (row.doc_id for row in kept.collect()))) == ["1", "2", "4", "None", "None"]
    assert near_copies(docs.limit(0)).collect() == []


def test_components_reach_along_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(links)
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    nodes = {node for a, b in links if a != b for node in (a, b)}
    assert {row.node: row.component for row in found} == smallest_reachable(nodes, links[:] and [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)


def test_texts_that_share_only_common_passages_form_no_cluster(spark):
    # Made up for the test: texts of eight words, in which every shingle is common, and two near copies.
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(300)]
    rows = [*enumerate(texts), (300, texts[7] + " z")]
    sketches = module._sketches(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    found = module._suspects(sketches, module.needed_matches(85)).collect()
    assert {row.doc_id for row in found} == {7, 300} and len({row.cluster for row in found}) == 1


def test_long_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(module, "LIST_TEXTS", 4)
    rows = documents(6) + chain(60, random.Random(5))
    found = near_copies(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {tuple(row) for row in found} == expected(rows, 3, 85)
