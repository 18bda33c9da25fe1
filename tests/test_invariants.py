"""Cross-checks between reports that must hold on any event table."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import breakdowns, journeys, reports
from shoplens.functions.expressions import weekday_name


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ev(spark, data_root, request):
    import os

    path = f"{data_root}/{request.param}/shop_events.parquet"
    if not os.path.exists(path):
        pytest.skip("no such tables")
    return spark.read.parquet(path)


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_dates_roll_up_to_weekdays(ev):
    known = ev.where(F.col("user_id").isNotNull())
    by_date = reports.purchases_by_date(known)
    rolled = by_date.groupBy(weekday_name(F.col("event_date").cast("timestamp_ntz")).alias("weekday")).agg(
        F.sum("purchases").alias("purchases")
    )
    assert sorted(map(tuple, rolled.collect()), key=repr) == sorted(
        map(tuple, reports.purchases_by_weekday(known).collect()), key=repr
    )


def test_weekday_totals(ev):
    views = ev.where(F.col("event_type") == "view").count()
    purchases = ev.where(F.col("event_type") == "purchase").count()
    assert total(reports.views_by_weekday(ev), "views") == views
    assert total(reports.purchases_by_weekday(ev), "purchases") == purchases


def test_category_brands_add_up_to_the_category(ev):
    category = "electronics.smartphone"
    views = total(reports.category_brand_views(ev, category), "views")
    ranked = {r.category_code: r.view_count for r in reports.most_viewed_categories(ev).collect()}
    assert views == ranked.get(category, 0)
    per_category = breakdowns.brand_views_by_category(ev).where(F.col("category_code") == category)
    assert list(map(tuple, per_category.drop("category_code").collect())) == list(
        map(tuple, reports.category_brand_views(ev, category).collect())
    )


def test_named_categories_add_up_to_views_with_a_code(ev):
    with_code = ev.where((F.col("event_type") == "view") & F.col("category_code").isNotNull()).count()
    assert total(reports.most_viewed_categories(ev), "view_count") == with_code


def test_brand_counts_add_up_to_rows(ev):
    assert total(breakdowns.brand_event_counts(ev), "events") == ev.count()
    revenue = ev.where(F.col("event_type") == "purchase").agg(F.sum("price")).first()[0]
    assert total(breakdowns.brand_revenue(ev), "revenue") == pytest.approx(float(revenue))


def test_session_summaries_cover_all_session_rows(ev):
    summaries = journeys.session_summaries(ev)
    assert total(summaries, "events") == ev.where(F.col("user_session").isNotNull()).count()
    assert summaries.where(F.col("first_event") > F.col("last_event")).count() == 0


def test_user_journey_holds_every_row_of_the_user(ev):
    user = reports.top_customers(ev, 1).first().user_id
    assert reports.user_journey(ev, user).count() == ev.where(F.col("user_id") == user).count()


def test_automated_session_thresholds(ev):
    sessions = ev.where(F.col("user_session").isNotNull()).select("user_session").distinct().count()
    assert journeys.automated_sessions(ev, min_events=1).count() == sessions
    flagged = journeys.automated_sessions(ev)
    assert flagged.where(~(F.col("by_volume") | F.col("by_rate"))).count() == 0
    kept = journeys.without_automated_sessions(ev)
    removed = ev.join(flagged.select("user_session"), "user_session", "left_semi").count()
    assert kept.count() + removed == ev.count()
