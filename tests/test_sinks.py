"""CSV reports: one headerless file, NULL as an empty field, text kept exactly."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from shoplens import jobs
from shoplens.sources.csv_files import read_report, write_report
from shoplens.sources.views import register_events, working_set
from shoplens.operators.ranking import ranking_order
from shoplens.plans import monthly
from tests.test_monthly_reports import REPORT_JOBS

# Made-up report rows for the test: spaces, commas, an empty text, a NULL.
SCHEMA = "brand string, n bigint, share double"
ROWS = [("acme ", 3, 0.5), (" Acme", 2, None), (None, 1, 1e-7), ("a,b", 4, 2.0), ("", 5, 3.25)]


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="shoplens-sink-"), name)


def test_single_file_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = write_report(df, fresh("report"), order_by=ranking_order("n", "brand"))
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text == ['"",5,3.25', '"a,b",4,2.0', "acme ,3,0.5", " Acme,2,", ",1,1.0E-7"]
    back = read_report(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_parallel_write_keeps_partitions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = write_report(df, fresh("parallel"), single_file=False)
    assert len(glob.glob(f"{path}/part-*")) == 3


def test_any_reader_finds_only_the_newest_run(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = fresh("again")
    for single_file, rows in ((True, df), (False, df.repartition(3)), (True, df.where("n > 2"))):
        assert write_report(rows, folder, single_file) == folder
        assert spark.read.csv(folder).count() == rows.count()
        assert sorted(map(tuple, read_report(spark, folder, df.schema).collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert [name for name in os.listdir(os.path.dirname(folder)) if not name.startswith("_")] == ["again"]
    assert len(glob.glob(f"{os.path.dirname(folder)}/_again-*/_SUCCESS")) == 2


def test_a_folder_with_other_things_is_left_alone(spark):
    folder = fresh("mine")
    os.makedirs(f"{folder}/photos")
    with pytest.raises(ValueError, match="more than a report"):
        write_report(spark.createDataFrame(ROWS, SCHEMA), folder)
    assert os.listdir(folder) == ["photos"]


def test_line_breaks_and_fractions_of_a_second_survive(spark):
    rows = [("two\nlines", dt.datetime(2025, 9, 1, 0, 0, 0, 250_000)), ('"\r\n,', dt.datetime(2025, 9, 1)), (None, None)]
    df = spark.createDataFrame(rows, "note string, at timestamp_ntz")
    write_report(df, folder := fresh("notes"))
    assert sorted(map(tuple, read_report(spark, folder, df.schema).collect()), key=repr) == sorted(rows, key=repr)


def test_view_and_working_set(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    register_events(df, "brands_view")
    assert spark.sql("SELECT count(*) AS c FROM brands_view WHERE n > 2").first().c == 3
    with working_set(df, ["brand"]) as cached:
        assert cached.columns == ["brand"]
        assert cached.is_cached
    assert not cached.is_cached


def test_monthly_suite_writes_every_report(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/event_lines.parquet")
    folder = fresh("suite")
    listing = {r.report: r for r in monthly.monthly_report_suite(spark, lines, folder).collect()}
    assert len(listing) == 14
    for report in monthly.MONTHLY_REPORTS:
        assert listing[report.name].path == f"{folder}/{report.name}"
        assert len(glob.glob(f"{folder}/{report.name}/part-*")) == 1
    for name, job in REPORT_JOBS.items():
        expected = job(spark, f"{data_root}/sf0.001")
        written = read_report(spark, f"{folder}/{name}", expected.schema)
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
        assert listing[name].rows == expected.count()
