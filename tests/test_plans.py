"""Physical plans: pushed filters, pruned columns, partial aggregation, no Python."""

import re

import pytest

from shoplens import jobs
from shoplens.plans import predictions, quality


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_top_k_uses_take_ordered(spark, data_dir):
    plan = plan_of(jobs.top_purchased_brands(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<event_type:string,brand:string>" in plan


def test_category_filter_reaches_scan(spark, data_dir):
    plan = plan_of(jobs.category_brand_views(spark, data_dir))
    assert "EqualTo(category_code,electronics.smartphone)" in plan


def test_partial_aggregation_before_shuffle(spark, data_dir):
    plan = plan_of(jobs.most_viewed_categories(spark, data_dir))
    assert plan.count("HashAggregate") >= 2


def test_one_scan_for_scalar_metrics(spark, data_dir):
    for job in (jobs.conversion_rates, jobs.avg_purchases_per_customer):
        assert plan_of(job(spark, data_dir)).count("FileScan parquet") == 1


def test_no_python_in_standard_reports(spark, data_dir):
    for job in (jobs.user_activity, jobs.purchases_by_weekday, jobs.session_summaries, jobs.ingest_event_lines):
        plan = plan_of(job(spark, data_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_small_lookup_is_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in plan_of(jobs.category_code_mismatches(spark, data_dir))


def test_session_paths_leave_other_sessions_out_first(spark, data_dir):
    plan = plan_of(jobs.purchasing_session_paths(spark, data_dir)).split("== Initial Plan ==")[-1]
    assert "LeftSemi" in plan and "Window" not in plan


def test_shopper_conversion_rates_read_the_log_once(spark, data_dir):
    plan = plan_of(jobs.shopper_conversion_rates(spark, data_dir)).split("== Initial Plan ==")[-1]
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_recommendation_tasks_grow_with_the_scores(spark, data_dir, monkeypatch):
    monkeypatch.setattr(predictions, "SCORES_PER_TASK", 10_000)
    plan = plan_of(jobs.product_recommendations(spark, data_dir))
    dealt = re.search(r"hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    assert int(dealt[1]) > 10


def test_product_sets_are_mined_once(spark, data_dir):
    assert "ExistingRDD" not in plan_of(jobs.product_sets_viewed_together(spark, data_dir))


def test_repeated_rows_are_dealt_out_before_grouping(spark, data_dir, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1000)
    plan = plan_of(jobs.repeated_event_rows(spark, data_dir))
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning") :]
    assert ", 39), REPARTITION_BY_NUM" in plan  # 38,157 rows
