"""Quality measures against a plain reading of their definitions, and what the bands reject."""

import base64
import random
import re

import pytest

from shoplens.llm.quality_rules import drop_poor_texts, judge_quality
from tests.llm.samples import SCHEMA, documents

# Made-up texts: prose-like, repeated lines, symbols, junk and blanks.
LINES = "One line.\n\n \nOne line.\nOther | line\nOne line.\none line.\n"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {i + step for i, window in enumerate(windows) if windows.count(window) > 1 for step in range(8)}
    repeated = sum(line in lines[:place] for place, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(seen) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(seen), failed


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    return " ".join(rng.choices(words, weights=[1 / (i + 3) for i in range(3000)], k=6000))


def test_measures_equal_their_definitions(spark, prose):
    rows = documents() + [(-1, LINES * 2, None, None, 0), (-2, "a b c d e f g h i " * 3, None, None, 0), (None, "x", "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        row = found[doc_id]
        assert tuple(row)[1:6] + (row.base_failed,) == measures(text), text
        assert not (row.base_failed and row.kept)


def test_bands_reject_junk_and_keep_prose(spark, prose):
    rng = random.Random(6)
    encoded = base64.b64encode(rng.randbytes(9000)).decode()
    junk = " ".join(encoded[i : i + 60] for i in range(0, len(encoded), 60))
    table = "\n".join(f"row {i} | none | none | none | none | none" for i in range(400))
    texts = {1: prose, 2: prose[:700], 3: junk, 4: table, 5: prose[:9000] + junk, 6: prose + junk[:2000], 7: prose * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS ratio", "2 AS found")
    assert {row.doc_id: row.kept for row in judge_quality(docs).collect()} == {
        1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False
    }
    kept = drop_poor_texts(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 2, 6}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert judge_quality(docs).collect() == [] and drop_poor_texts(docs).collect() == []
