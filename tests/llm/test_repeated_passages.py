import hashlib

import pytest

from shoplens.llm import repeated_passages
from shoplens.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import SCHEMA, documents


def expected(rows, window):
    """Every window looked up among all earlier ones."""
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            piece = tuple(words[start : start + window])
            if piece in seen:
                gone.update(range(start, start + window))
            seen.add(piece)
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    return result


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 20), (3, 4)])
def test_removes_what_a_search_of_all_windows_removes(spark, seed, window):
    rows = documents(seed)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected(rows, window)
    assert len(found) == len(rows) and sum(row.n_removed for row in found) > 0


def test_hits_of_different_groups_never_meet_in_one_bucket(spark, monkeypatch):
    asked, answer = [], repeated_passages._answer
    monkeypatch.setattr(repeated_passages, "_answer", lambda rows, decide: asked.append(rows) or answer(rows, decide))
    remove_repeated_passages(spark.createDataFrame(documents(4), SCHEMA))
    hits = asked[1].where("firsts IS NULL").select("grp", "bucket").collect()
    assert len({row.bucket for row in hits}) == len({row.grp for row in hits}) == len(hits) > 8


def test_repeated_rows_and_missing_ids_follow_the_others(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (7, text), (7, text), (3, "short")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = sorted((row.doc_id is None, row.doc_id, row.n_removed) for row in found.collect())
    assert removed == [(False, 3, 0), (False, 7, 0), (False, 7, 25), (True, None, 25)]


def test_takes_an_empty_table_and_refuses_odd_windows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).collect() == []
    with pytest.raises(ValueError, match="even"):
        remove_repeated_passages(docs, window=5)
