"""Streaming jobs fed in several batches, stopped and resumed, end at the batch answer."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from shoplens.plans import reports
from shoplens.sources.lines import parse_event_lines
from shoplens.streaming import ingest, reports as running
from tests.oracle import rows, sql_rows


def split_into_files(source, folder, parts):
    table = pq.read_table(source)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def landing(data_root):
    """Events in eight files, delivered in two rounds of four (the second round later)."""
    root = tempfile.mkdtemp(prefix="shoplens-stream-")
    split_into_files(f"{data_root}/sf0.01/shop_events.parquet", f"{root}/all", 8)
    os.makedirs(f"{root}/landing")
    names = sorted(os.listdir(f"{root}/all"))
    return root, names


def deliver(root, names):
    for name in names:
        os.link(f"{root}/all/{name}", f"{root}/landing/{name}")


BATCH = {
    "user_activity": reports.user_activity,
    "category_views": lambda ev: reports.most_viewed_categories(ev),
    "top_purchased_products": reports.top_purchased_products,
}


def test_resume_without_double_counting(spark, data_root, landing):
    root, names = landing
    state = tempfile.mkdtemp(prefix="shoplens-state-")
    deliver(root, names[:4])
    first = {n: running.run_report(spark, n, f"{root}/landing", f"{state}/{n}", max_files_per_trigger=1) for n in BATCH}
    partial = spark.read.parquet(*[f"{root}/all/{n}" for n in names[:4]])
    for n, fn in BATCH.items():
        assert rows(first[n].collect()) == rows(fn(partial).collect())
    deliver(root, names[4:])
    ev = spark.read.parquet(f"{root}/all")
    for n, fn in BATCH.items():
        again = running.run_report(spark, n, f"{root}/landing", f"{state}/{n}", max_files_per_trigger=3)
        assert rows(again.collect()) == rows(fn(ev).collect())
    rates = running.run_report(spark, "conversion_rates", f"{root}/landing", f"{state}/rates", max_files_per_trigger=2)
    assert rows(rates.drop("views", "carts", "purchases").collect()) == rows(reports.conversion_rates(ev).collect())


def test_hourly_activity_resumes_and_reads_its_source_once(spark, landing):
    root, names = landing
    work = tempfile.mkdtemp(prefix="shoplens-hourly-")
    os.makedirs(f"{work}/landing")
    report = running.RUNNING_REPORTS["hourly_activity"]
    for part in (names[:3], names[3:]):
        for name in part:
            os.link(f"{root}/all/{name}", f"{work}/landing/{name}")
        query, result = running.start_report(
            spark, report, f"{work}/landing", f"{work}/checkpoint", f"{work}/output", max_files_per_trigger=2
        )
        query.awaitTermination()
        assert {len(progress.sources) for progress in query.recentProgress} == {1}
        con = duckdb.connect()
        con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{work}/landing/*.parquet')")
        columns, expected = sql_rows(con, running.RUNNING_HOURLY_ACTIVITY_SQL)
        found = running.read_latest(spark, f"{work}/output", result.schema)
        assert found.columns == columns
        assert rows(found.collect()) == expected


def test_closed_hours_appear_once(spark, landing):
    root, _ = landing
    source = f"{root}/all"
    state = tempfile.mkdtemp(prefix="shoplens-hourly-")
    closed = running.run_watermarked_hourly_purchases(spark, source, state, "2 hours", max_files_per_trigger=1)
    purchases = spark.read.parquet(source).where("event_type = 'purchase'").count()
    assert 0 < closed.agg({"purchases": "sum"}).first()[0] <= purchases
    assert closed.count() == closed.select("window_start").distinct().count()


def test_incremental_ingest_loads_each_line_once(spark, data_root):
    root = tempfile.mkdtemp(prefix="shoplens-ingest-")
    split_into_files(f"{data_root}/sf0.01/event_lines.parquet", f"{root}/all", 6)
    os.makedirs(f"{root}/landing")
    names = sorted(os.listdir(f"{root}/all"))
    for name in names[:2]:
        os.link(f"{root}/all/{name}", f"{root}/landing/{name}")
    state = f"{root}/state"
    first = ingest.run_ingest(spark, f"{root}/landing", state, max_files_per_trigger=1)
    assert first.count() > 0
    for name in names[2:]:
        os.link(f"{root}/all/{name}", f"{root}/landing/{name}")
    ingest.run_ingest(spark, f"{root}/landing", state, max_files_per_trigger=2)
    final = ingest.run_ingest(spark, f"{root}/landing", state)
    expected = parse_event_lines(spark.read.parquet(f"{data_root}/sf0.01/event_lines.parquet"))
    assert final.count() == expected.count()
    assert final.select("file_name", "line_no").distinct().count() == expected.count()
    assert rows(final.collect()) == rows(expected.collect())


def test_snapshots_read_the_newest_complete_version(spark):
    from shoplens.streaming.snapshots import SnapshotSink, read_latest

    root = tempfile.mkdtemp(prefix="shoplens-snap-")
    schema = "k string, n bigint"
    assert read_latest(spark, f"{root}/out", spark.createDataFrame([], schema).schema).count() == 0
    first = SnapshotSink(f"{root}/out")
    first(spark.createDataFrame([("a", 1)], schema), 0)
    first(spark.createDataFrame([("a", 2)], schema), 1)
    # A replay of batch 1 whose write never finished: files but no success marker.
    broken = f"{root}/out/batch={1:020d}/run=99999999999999999999-broken"
    spark.createDataFrame([("a", -1)], schema).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    latest = read_latest(spark, f"{root}/out", spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in latest.collect()] == [("a", 2)]
    again = SnapshotSink(f"{root}/out")
    again(spark.createDataFrame([("a", 3)], schema), 1)
    latest = read_latest(spark, f"{root}/out", spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in latest.collect()] == [("a", 3)]


def test_watermark_closes_hours_and_drops_late_rows(spark):
    import datetime as dt

    from shoplens.schema import EVENT_SCHEMA

    root = tempfile.mkdtemp(prefix="shoplens-wm-")

    def purchase(hour, minute):
        # Made-up purchase events for the test.
        return (dt.datetime(2025, 9, 2, hour, minute), "purchase", 1, 2, None, None, None, 7, "s")

    deliveries = [
        [purchase(10, 5), purchase(10, 30)],
        [purchase(14, 10)],
        [purchase(13, 20)],
        [purchase(9, 15)],
    ]
    os.makedirs(f"{root}/landing")
    for i, rows_ in enumerate(deliveries):
        spark.createDataFrame(rows_, EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/tmp{i}")
        (part,) = [f for f in os.listdir(f"{root}/tmp{i}") if f.endswith(".parquet")]
        os.link(f"{root}/tmp{i}/{part}", f"{root}/landing/{i:03d}.parquet")
        # The stream source takes files in order of modification time: one minute apart.
        stamp = 1_750_000_000 + 60 * i
        os.utime(f"{root}/landing/{i:03d}.parquet", (stamp, stamp))
    closed = running.run_watermarked_hourly_purchases(spark, f"{root}/landing", f"{root}/state", "2 hours", 1)
    got = sorted((r.window_start, r.window_end, r.purchases) for r in closed.collect())
    # The watermark reaches 12:10 after the second file, so 10:00-11:00 closes with the
    # third. Spark judges a row late against the watermark of the batch before, so the
    # 09:15 row of the fourth file is dropped; 13:00 and 14:00 stay open.
    assert got == [(dt.datetime(2025, 9, 2, 10), dt.datetime(2025, 9, 2, 11), 2)]


def test_ingest_survives_a_stop_in_the_middle(spark, data_root):
    import time

    root = tempfile.mkdtemp(prefix="shoplens-stop-")
    split_into_files(f"{data_root}/sf0.01/event_lines.parquet", f"{root}/landing", 6)
    state = f"{root}/state"
    query = ingest.start_ingest(
        spark, f"{root}/landing", f"{state}/table", f"{state}/checkpoint",
        trigger={"processingTime": "0 seconds"}, max_files_per_trigger=1,
    )
    deadline = time.time() + 60
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    final = ingest.run_ingest(spark, f"{root}/landing", state)
    expected = parse_event_lines(spark.read.parquet(f"{data_root}/sf0.01/event_lines.parquet"))
    assert final.count() == expected.count()
    assert rows(final.collect()) == rows(expected.collect())


def test_running_report_stays_current_while_files_arrive(spark, data_root):
    import time

    root = tempfile.mkdtemp(prefix="shoplens-live-")
    split_into_files(f"{data_root}/sf0.01/shop_events.parquet", f"{root}/all", 3)
    os.makedirs(f"{root}/landing")
    names = sorted(os.listdir(f"{root}/all"))
    report = running.RUNNING_REPORTS["user_activity"]
    query, result = running.start_report(
        spark, report, f"{root}/landing", f"{root}/checkpoint", f"{root}/output", trigger={"processingTime": "1 second"}
    )
    try:
        for i, name in enumerate(names):
            os.link(f"{root}/all/{name}", f"{root}/landing/{name}")
            expected = rows(reports.user_activity(spark.read.parquet(*[f"{root}/all/{n}" for n in names[: i + 1]])).collect())
            deadline = time.time() + 90
            current = None
            while time.time() < deadline:
                current = rows(running.read_latest(spark, f"{root}/output", result.schema).collect())
                if current == expected:
                    break
                time.sleep(0.5)
            assert current == expected
    finally:
        query.stop()
