"""Cart streams fed file by file, late rows included, stopped and resumed."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.streaming import carts
from tests.oracle import rows, sql_rows
from tests.test_streaming import split_into_files


@pytest.fixture(scope="module")
def rounds(data_root):
    """The log in six files, so that rows come up to days late, delivered in two rounds."""
    root = tempfile.mkdtemp(prefix="shoplens-carts-")
    split_into_files(f"{data_root}/sf0.01/shop_events.parquet", f"{root}/all", 6)
    return root, sorted(os.listdir(f"{root}/all"))


@pytest.mark.parametrize(
    "run, sql", [(carts.run_cart_reminders, carts.CART_REMINDERS_SQL), (carts.run_cart_purchases, carts.CART_PURCHASES_SQL)]
)
def test_resumes_with_the_answer_for_all_rows_so_far(spark, rounds, run, sql):
    root, names = rounds
    work = tempfile.mkdtemp(prefix="shoplens-carts-")
    os.makedirs(f"{work}/landing")
    for part in (names[:2], names[2:3], names[3:]):
        for name in part:
            os.link(f"{root}/all/{name}", f"{work}/landing/{name}")
        found = run(spark, f"{work}/landing", f"{work}/state", max_files_per_trigger=1)
        delivered = [pq.read_table(f"{work}/landing/{name}") for name in sorted(os.listdir(f"{work}/landing"))]
        columns, expected = sql_rows(connect_to(delivered), sql)
        assert found.columns == columns
        assert rows(found.collect()) == expected and expected
    again = run(spark, f"{work}/landing", f"{work}/state", max_files_per_trigger=1)
    assert rows(again.collect()) == expected


def connect_to(tables):
    con = duckdb.connect()
    con.register("shop_events", pa.concat_tables(tables))
    return con


def test_quiet_carts_of_one_user():
    # Times in minutes; made-up touches of products 1 and 2.
    touches = {(0, 1, True), (10, 2, True), (80, 1, False), (80, 1, True), (90, 2, False), (200, 1, True), (200, 1, False), (300, 2, True)}
    assert carts.quiet_carts(touches, quiet=60) == {10: 2, 300: 1}
    assert carts.quiet_carts({(0, 1, True), (60, 1, False)}, quiet=60) == {}
    assert carts.quiet_carts(set()) == {}
