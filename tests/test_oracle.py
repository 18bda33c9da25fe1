"""Every analysis with SQL beside it gives the same rows and columns as that SQL in DuckDB."""

import os

import pytest

from shoplens import jobs
from shoplens.plans import basics, breakdowns, customers, journeys, quality, reports, sequences, timing
from shoplens.streaming import carts
from shoplens.streaming import reports as running
from tests.oracle import connect, rows, sql_rows

# (job, SQL, whether row order is part of the result)
CASES = {
    "user_activity": (jobs.user_activity, reports.USER_ACTIVITY_SQL, False),
    "conversion_rates": (jobs.conversion_rates, reports.CONVERSION_RATES_SQL, False),
    "avg_purchases_per_customer": (jobs.avg_purchases_per_customer, reports.AVG_PURCHASES_PER_CUSTOMER_SQL, False),
    "purchases_by_date": (jobs.purchases_by_date, reports.PURCHASES_BY_DATE_SQL, True),
    "purchases_by_weekday": (jobs.purchases_by_weekday, reports.PURCHASES_BY_WEEKDAY_SQL, False),
    "views_by_weekday": (jobs.views_by_weekday, reports.VIEWS_BY_WEEKDAY_SQL, False),
    "most_viewed_categories": (jobs.most_viewed_categories, reports.MOST_VIEWED_CATEGORIES_SQL, True),
    "top_carted_categories": (jobs.top_carted_categories, reports.TOP_CARTED_CATEGORIES_SQL, True),
    "least_grossing_categories": (jobs.least_grossing_categories, reports.LEAST_GROSSING_CATEGORIES_SQL, True),
    "top_purchased_brands": (jobs.top_purchased_brands, reports.TOP_PURCHASED_BRANDS_SQL, True),
    "top_purchased_products": (jobs.top_purchased_products, reports.TOP_PURCHASED_PRODUCTS_SQL, True),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL, True),
    "category_brand_purchases": (jobs.category_brand_purchases, reports.CATEGORY_BRAND_PURCHASES_SQL, True),
    "category_brand_views": (jobs.category_brand_views, reports.CATEGORY_BRAND_VIEWS_SQL, True),
    "session_path": (jobs.session_path, reports.SESSION_PATH_SQL, True),
    "user_journey": (jobs.user_journey, reports.USER_JOURNEY_SQL, True),
    "top_grossing_categories": (jobs.top_grossing_categories, breakdowns.TOP_GROSSING_CATEGORIES_SQL, True),
    "brand_revenue": (jobs.brand_revenue, breakdowns.BRAND_REVENUE_SQL, False),
    "top_spending_customers": (jobs.top_spending_customers, breakdowns.TOP_SPENDING_CUSTOMERS_SQL, True),
    "daily_revenue": (jobs.daily_revenue, breakdowns.DAILY_REVENUE_SQL, True),
    "daily_activity_by_type": (jobs.daily_activity_by_type, breakdowns.DAILY_ACTIVITY_BY_TYPE_SQL, True),
    "category_conversion_rates": (jobs.category_conversion_rates, breakdowns.CATEGORY_CONVERSION_RATES_SQL, False),
    "brand_conversion_rates": (jobs.brand_conversion_rates, breakdowns.BRAND_CONVERSION_RATES_SQL, False),
    "product_funnel_counts": (jobs.product_funnel_counts, breakdowns.PRODUCT_FUNNEL_COUNTS_SQL, False),
    "brand_purchases_by_category": (jobs.brand_purchases_by_category, breakdowns.BRAND_PURCHASES_BY_CATEGORY_SQL, True),
    "brand_views_by_category": (jobs.brand_views_by_category, breakdowns.BRAND_VIEWS_BY_CATEGORY_SQL, True),
    "top_products_per_category": (jobs.top_products_per_category, breakdowns.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    "busiest_sessions": (jobs.busiest_sessions, breakdowns.BUSIEST_SESSIONS_SQL, True),
    "least_active_products": (jobs.least_active_products, breakdowns.LEAST_ACTIVE_PRODUCTS_SQL, True),
    "brand_event_counts": (jobs.brand_event_counts, breakdowns.BRAND_EVENT_COUNTS_SQL, True),
    "session_summaries": (jobs.session_summaries, journeys.SESSION_SUMMARIES_SQL, False),
    "user_summaries": (jobs.user_summaries, journeys.USER_SUMMARIES_SQL, False),
    "purchasing_session_paths": (jobs.purchasing_session_paths, journeys.PURCHASING_SESSION_PATHS_SQL, False),
    "session_purchase_view_pct": (jobs.session_purchase_view_pct, journeys.SESSION_PURCHASE_VIEW_PCT_SQL, False),
    "user_events_per_session": (jobs.user_events_per_session, journeys.USER_EVENTS_PER_SESSION_SQL, False),
    "distinct_entity_counts": (jobs.distinct_entity_counts, journeys.DISTINCT_ENTITY_COUNTS_SQL, False),
    "repeated_event_rows": (jobs.repeated_event_rows, quality.REPEATED_EVENT_ROWS_SQL, False),
    "category_code_mismatches": (jobs.category_code_mismatches, quality.CATEGORY_CODE_MISMATCHES_SQL, False),
    "events_outside_month": (jobs.events_outside_month, quality.EVENTS_OUTSIDE_MONTH_SQL, True),
    "streaming_user_activity": (jobs.streaming_user_activity, running.RUNNING_USER_ACTIVITY_SQL, False),
    "streaming_purchases_by_date": (jobs.streaming_purchases_by_date, running.RUNNING_PURCHASES_BY_DATE_SQL, False),
    "streaming_category_views": (jobs.streaming_category_views, running.RUNNING_CATEGORY_VIEWS_SQL, False),
    "streaming_top_purchased_products": (jobs.streaming_top_purchased_products, running.RUNNING_TOP_PURCHASED_PRODUCTS_SQL, False),
    "streaming_conversion_rates": (jobs.streaming_conversion_rates, running.RUNNING_CONVERSION_RATES_SQL, False),
    "streaming_hourly_activity": (jobs.streaming_hourly_activity, running.RUNNING_HOURLY_ACTIVITY_SQL, False),
    "events_by_category_file": (jobs.events_by_category_file, jobs.EVENTS_BY_CATEGORY_SQL, False),
    "purchase_rows_files": (jobs.purchase_rows_files, jobs.PURCHASE_ROWS_SQL, False),
    "carted_products_sql": (jobs.carted_products_sql, basics.CARTED_PRODUCTS_SQL.format(view="shop_events"), False),
    "catalogue_activity": (jobs.catalogue_activity, basics.CATALOGUE_ACTIVITY_SQL, False),
    "user_product_activity": (jobs.user_product_activity, basics.USER_PRODUCT_ACTIVITY_SQL, False),
    "cart_additions": (jobs.cart_additions, basics.CART_ADDITIONS_SQL, False),
    "category_cart_additions": (jobs.category_cart_additions, basics.CATEGORY_CART_ADDITIONS_SQL, False),
    "branded_events_by_category": (jobs.branded_events_by_category, basics.BRANDED_EVENTS_BY_CATEGORY_SQL, False),
    "purchase_revenue_by_brand": (jobs.purchase_revenue_by_brand, basics.PURCHASE_REVENUE_BY_BRAND_SQL, False),
    "distinct_users_sessions_brands": (jobs.distinct_users_sessions_brands, basics.DISTINCT_USERS_SESSIONS_BRANDS_SQL, False),
    "event_type_totals": (jobs.event_type_totals, basics.EVENT_TYPE_TOTALS_SQL, False),
    "brands_by_events": (jobs.brands_by_events, basics.BRANDS_BY_EVENTS_SQL, True),
    "largest_sessions": (jobs.largest_sessions, basics.LARGEST_SESSIONS_SQL, True),
    "quietest_products": (jobs.quietest_products, basics.QUIETEST_PRODUCTS_SQL, True),
    "event_dates": (jobs.event_dates, basics.EVENT_DATES_SQL, False),
    "event_weekdays": (jobs.event_weekdays, basics.EVENT_WEEKDAYS_SQL, False),
    "session_purchase_rate": (jobs.session_purchase_rate, basics.SESSION_PURCHASE_RATE_SQL, False),
    "events_per_session": (jobs.events_per_session, basics.EVENTS_PER_SESSION_SQL, False),
    "hourly_conversion_rates": (jobs.hourly_conversion_rates, breakdowns.HOURLY_CONVERSION_RATES_SQL, True),
    "session_funnel": (jobs.session_funnel, journeys.SESSION_FUNNEL_SQL, False),
    "category_activity": (jobs.category_activity, quality.CATEGORY_ACTIVITY_SQL, False),
    "cart_abandonment": (jobs.cart_abandonment, journeys.CART_ABANDONMENT_SQL, False),
    "repeat_buyers": (jobs.repeat_buyers, journeys.REPEAT_BUYERS_SQL, False),
    "price_bands": (jobs.price_bands, breakdowns.PRICE_BANDS_SQL, False),
    "brand_loyalty": (jobs.brand_loyalty, journeys.BRAND_LOYALTY_SQL, False),
    "automated_sessions": (jobs.automated_sessions, journeys.AUTOMATED_SESSIONS_SQL, False),
    "shopper_conversion_rates": (jobs.shopper_conversion_rates, journeys.SHOPPER_CONVERSION_RATES_SQL, False),
    "shopper_top_purchased_products": (
        jobs.shopper_top_purchased_products, journeys.SHOPPER_TOP_PURCHASED_PRODUCTS_SQL, True
    ),
    "shopper_daily_revenue": (jobs.shopper_daily_revenue, journeys.SHOPPER_DAILY_REVENUE_SQL, True),
    "product_view_to_purchase_lag": (
        jobs.product_view_to_purchase_lag, journeys.PRODUCT_VIEW_TO_PURCHASE_LAG_SQL, False
    ),
    "customer_value_scores": (jobs.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL, False),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention, customers.WEEKLY_COHORT_RETENTION_SQL, False),
    "open_carts": (jobs.open_carts, customers.OPEN_CARTS_SQL, False),
    "products_bought_together": (jobs.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "streaming_daily_revenue": (jobs.streaming_daily_revenue, running.RUNNING_DAILY_REVENUE_SQL, False),
    "ordered_product_funnel": (jobs.ordered_product_funnel, sequences.ORDERED_PRODUCT_FUNNEL_SQL, False),
    "price_before_purchase": (jobs.price_before_purchase, sequences.PRICE_BEFORE_PURCHASE_SQL, False),
    "price_change_response": (jobs.price_change_response, sequences.PRICE_CHANGE_RESPONSE_SQL, False),
    "session_entry_categories": (jobs.session_entry_categories, journeys.SESSION_ENTRY_CATEGORIES_SQL, False),
    "category_level_totals": (jobs.category_level_totals, breakdowns.CATEGORY_LEVEL_TOTALS_SQL, False),
    "unusual_hours": (jobs.unusual_hours, timing.UNUSUAL_HOURS_SQL, False),
    "repurchase_curve": (jobs.repurchase_curve, timing.REPURCHASE_CURVE_SQL, False),
    "peak_active_sessions": (jobs.peak_active_sessions, timing.PEAK_ACTIVE_SESSIONS_SQL, False),
    "cart_reminders": (jobs.cart_reminders, carts.CART_REMINDERS_SQL, False),
    "streaming_cart_purchases": (jobs.streaming_cart_purchases, carts.CART_PURCHASES_SQL, False),
}

# The odd copy has NULLs, repeated rows and repeated keys; sf0.01 is the regular scale.
SCALES = ("odd", "sf0.01")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    job, sql, ordered = CASES[name]
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = job(spark, data_dir)
    columns, expected = sql_rows(connect(data_dir), sql, ordered)
    assert df.columns == columns
    assert rows(df.collect(), ordered) == expected
