"""Every analysis with SQL still gives the SQL's answer when one key holds a third of the rows."""

import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import connect, rows, sql_rows
from tests.test_oracle import CASES

# Made-up hot keys for the test: one robot-like user and session, one product.
HOT_USER = 100000001
HOT_SESSION = "00000000-0000-0000-0000-00000000beef"
HOT_PRODUCT = 1005115


@pytest.fixture(scope="module")
def skewed_dir(data_root):
    """The sf0.01 tables with every third event moved to the hot user, session and product."""
    folder = tempfile.mkdtemp(prefix="shoplens-skew-")
    events = pq.read_table(f"{data_root}/sf0.01/shop_events.parquet")
    hot = pa.array([i % 3 == 0 for i in range(events.num_rows)])
    columns = {name: events.column(name) for name in events.column_names}
    columns["user_id"] = pc.if_else(hot, pa.scalar(HOT_USER, pa.int64()), columns["user_id"])
    columns["user_session"] = pc.if_else(hot, pa.scalar(HOT_SESSION), columns["user_session"])
    columns["product_id"] = pc.if_else(hot, pa.scalar(HOT_PRODUCT, pa.int64()), columns["product_id"])
    pq.write_table(pa.table(columns, schema=events.schema), f"{folder}/shop_events.parquet")
    for name in ("event_lines", "category_tree"):
        pq.write_table(pq.read_table(f"{data_root}/sf0.01/{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_under_skew(spark, skewed_dir, name):
    job, sql, ordered = CASES[name]
    df = job(spark, skewed_dir)
    columns, expected = sql_rows(connect(skewed_dir), sql, ordered)
    assert df.columns == columns
    assert rows(df.collect(), ordered) == expected
