"""The clean event table, reports rerun after a delivery, and ranks among all rows."""

from collections import Counter

import pytest

from shoplens import jobs
from shoplens.operators.ranking import rows_below
from shoplens.schema import EVENT_COLUMNS
from tests import brute_force
from tests.oracle import connect


def tidy(text):
    return (text or "").strip(" ").lower() or None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_event_table(spark, data_root, scale):
    lines = connect(f"{data_root}/{scale}").execute("SELECT line FROM event_lines").fetchall()
    parsed = [brute_force.parse(line, "strict") for (line,) in lines if brute_force.is_content(line)]
    expected = Counter(
        tuple(tidy(event[c]) if c in ("event_type", "brand") else event[c] for c in EVENT_COLUMNS) for event in parsed if event
    )
    table = jobs.clean_event_table(spark, f"{data_root}/{scale}").collect()
    assert {tuple(row)[1:-1]: row.copies for row in table} == expected
    assert len(table) == len(expected)
    assert all(row.event_date == row.event_time.date() for row in table)


def test_report_before_and_after_the_last_file(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    lines = connect(data_dir).execute("SELECT file_name, line FROM event_lines").fetchall()
    last = max(name for name, _ in lines)
    expected = []
    for run, delivered in ((1, [l for f, l in lines if f != last]), (2, [l for _, l in lines])):
        events = [brute_force.parse(line, "report") for line in delivered if brute_force.is_content(line)]
        sold = Counter(e["brand"] for e in events if e and e["event_type"] == "purchase")
        counts = {brand: 0 if brand is None else n for brand, n in sold.items()}
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0] is None, item[0] or ""))[:10]
        expected += [(run, brand, n) for brand, n in best]
    found = [tuple(row) for row in jobs.rerun_report(spark, data_dir).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_rows_below(spark):
    values = [i * i % 1000 for i in range(3000)] + [5] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    assert {r.v: r.below for r in rows_below(df, "v").collect()} == {v: sum(w < v for w in values) for v in set(values)}
    assert rows_below(df.where("v < 0"), "v").count() == 0
