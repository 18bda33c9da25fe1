import hashlib
import string
from collections import defaultdict

from shoplens.llm.exact_copies import drop_exact_copies, exact_copies
from tests.llm.samples import SCHEMA, documents

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_keeps_the_largest_id_of_equal_texts(spark):
    rows = documents(4)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_copies(docs).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(rows)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(map(max, groups.values()))


def test_one_of_repeated_rows_stays_and_missing_ids_lose(spark):
    rows = [(5, "A"), (5, "a"), (None, "a"), (None, "b"), (5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", docs_marker())
    found = exact_copies(docs).where("kept").select("doc_id", "group_size").collect()
    assert sorted(map(tuple, found), key=str) == [(5, 1), (5, 3), (None, 1)]
    assert drop_exact_copies(docs).count() == 3


def docs_marker():
    from pyspark.sql import functions as F

    return F.lit("a column whose name the result uses too")


def test_takes_an_empty_table_and_uses_no_python(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(docs).collect() == []
    assert "Python" not in exact_copies(docs)._jdf.queryExecution().toString()
