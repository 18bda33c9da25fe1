"""The delivered-line parser against a plain-Python reading of the same rules."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.sources.lines import parse_event_lines, read_events, rejected_lines
from shoplens.sources.tables import EVENT_LINES_SCHEMA
from tests import brute_force as bf

EDGE_CSV = os.path.join(os.path.dirname(__file__), "edge_events.csv")

# Made-up lines for the test: odd spellings of every field.
ODD_LINES = [
    "",
    "   ",
    "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
    '2025-09-01 00:00:01 UTC,view,1,2,a.b,"ac,me",1.005,5,s',
    "2025-09-01 00:00:01 UTC,view,1,2,a.b,acme ,1.004,5,s",
    "2025-09-01 00:00:01 UTC, view,1,2,,VIEW,,,",
    "2025-02-29 00:00:01 UTC,view,1,2,,,,,",
    "2025-09-01 24:00:01 UTC,view,1,2,,,,,",
    "2025-09-01 00:00:01 UTC,view,+1,-2,,,-.5,5,s",
    "2025-09-01 00:00:01 UTC,view, 1,2,,,,,",
    "2025-09-01 00:00:01 UTC,view,1,2,,,1e3,5,s",
    "2025-09-01 00:00:01 UTC,view,9223372036854775807,2,,,,9223372036854775808,s",
    "2025-09-01 00:00:01 UTC,view,1,2.0,,,,5,s",
    "2025-09-01 00:00:01 UTC,view,1,2,,,99999999999999999.99,5,s",
    '2025-09-01 00:00:01 UTC,view,1,2,,,"1,299.00",5,s',
    "2025-09-01 00:00:01 UTC,view,1,2,,,12.3.4,5,s",
    "2025-09-01 00:00:01 UTC,view,1,2,,,  ,5,s",
    "2025-09-01 00:00:01 UTC,view,1,2,,,,,,",
    "2025-09-01T00:00:01Z,view,1,2,,,,,",
    'a"b,c,d,e,f,g,h,i,j',
]


def odd_lines(spark):
    rows = [("odd.csv", i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, EVENT_LINES_SCHEMA)


def expected(records, mode):
    out = {}
    for file_name, line_no, line in records:
        if bf.is_content(line):
            parsed = bf.parse(line, mode)
            if parsed is not None:
                out[(file_name, line_no)] = tuple(parsed.values())
    return out


def got(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


@pytest.mark.parametrize("mode", ["strict", "report", "permissive"])
def test_odd_lines(spark, mode):
    records = [("odd.csv", i + 1, line) for i, line in enumerate(ODD_LINES)]
    assert got(parse_event_lines(odd_lines(spark), mode=mode)) == expected(records, mode)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["strict", "report", "permissive"])
def test_delivered_lines(spark, data_root, scale, mode):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    records = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/event_lines.parquet").to_pylist()]
    lines = spark.read.parquet(f"{data_dir}/event_lines.parquet")
    assert got(parse_event_lines(lines, mode=mode)) == expected(records, mode)


def test_rejects_and_loads_partition_the_content_lines(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{data_dir}/event_lines.parquet")
    loaded = {(r[0], r[1]) for r in jobs.ingest_event_lines(spark, data_dir).select("file_name", "line_no").collect()}
    rejected = rejected_lines(lines).collect()
    rejected_keys = {(r[0], r[1]) for r in rejected}
    content = {(r[0], r[1]) for r in lines.where(F.trim("line") != "").where(F.col("line") != bf.HEADER_LINE).collect()}
    assert loaded.isdisjoint(rejected_keys)
    assert loaded | rejected_keys == content
    assert len(rejected) == len(rejected_keys)
    source = {(r[0], r[1]): r[2] for r in lines.collect()}
    assert all(source[(r[0], r[1])] == r[2] for r in rejected)


def test_parse_runs_once_per_line(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/event_lines.parquet")
    plan = parse_event_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_csv") == 1


def test_read_events_from_files(spark):
    folder = tempfile.mkdtemp(prefix="shoplens-csv-")
    shutil.copy(EDGE_CSV, folder)
    strict = read_events(spark, folder, mode="strict")
    lenient = read_events(spark, folder, mode="permissive")
    assert strict.count() == 11
    assert strict.select("brand").count() == 11
    assert lenient.count() == 16
    assert lenient.select("user_id").count() == 16
    assert read_events(spark, folder, mode="report").count() == 11


def test_delivered_prices(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got_prices = sorted(((r.price_text, r.price) for r in jobs.delivered_prices(spark, data_dir).collect()), key=repr)
    want = []
    for r in pq.read_table(f"{data_dir}/event_lines.parquet").to_pylist():
        if bf.is_content(r["line"]):
            fields = bf.fields_of(r["line"])
            if len(fields) == 9:
                value = bf.read_price(fields[6])
                want.append((fields[6], None if value is None else float(value)))
    assert got_prices == sorted(want, key=repr)


def test_event_and_quarantine_tables_append(spark, data_root):
    from shoplens.sources.tables import append_events, quarantine_lines

    data_dir = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{data_dir}/event_lines.parquet")
    table = os.path.join(tempfile.mkdtemp(prefix="shoplens-append-"), "events")
    events = parse_event_lines(lines)
    append_events(events, table)
    append_events(events, table)
    assert spark.read.parquet(table).count() == 2 * events.count()
    quarantine = os.path.join(tempfile.mkdtemp(prefix="shoplens-quarantine-"), "lines")
    quarantine_lines(rejected_lines(lines), quarantine)
    assert sorted(map(tuple, spark.read.parquet(quarantine).collect())) == sorted(
        map(tuple, jobs.reject_malformed_lines(spark, data_dir).collect())
    )
