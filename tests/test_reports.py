"""Reports, variants and chart data against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from clickpulse import jobs
from clickpulse.operators import rankings, reports
from tests.oracle import assert_same, duck

CASES = [
    (jobs.enriched_events, reports.ENRICHED_EVENTS_SQL),
    (jobs.location_traffic, reports.LOCATION_TRAFFIC_SQL),
    (jobs.active_users, reports.ACTIVE_USERS_SQL),
    (jobs.item_visits, reports.ITEM_VISITS_SQL),
    (jobs.weekday_traffic, reports.WEEKDAY_TRAFFIC_SQL),
    (jobs.item_cart_analysis, reports.ITEM_CART_ANALYSIS_SQL),
    (jobs.user_cart_analysis, reports.USER_CART_ANALYSIS_SQL),
    (jobs.item_cart_outer, reports.ITEM_CART_OUTER_SQL),
    (jobs.item_action_counts, reports.ITEM_ACTION_COUNTS_SQL),
    (jobs.user_action_counts, reports.USER_ACTION_COUNTS_SQL),
    (jobs.url_action_counts, reports.URL_ACTION_COUNTS_SQL),
    (jobs.top_users, rankings.TOP_USERS_SQL),
    (jobs.top_weekdays, rankings.TOP_WEEKDAYS_SQL),
    (jobs.top_visited_items, rankings.TOP_VISITED_ITEMS_SQL),
    (jobs.top_locations, rankings.TOP_LOCATIONS_SQL),
    (jobs.top_cart_items, rankings.TOP_CART_ITEMS_SQL),
    (jobs.top_cart_users, rankings.TOP_CART_USERS_SQL),
    (jobs.top_users_per_location, rankings.TOP_USERS_PER_LOCATION_SQL),
    (jobs.top_items_per_weekday, rankings.TOP_ITEMS_PER_WEEKDAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


EVENT_SCHEMA = ", ".join(
    f"{c} string" for c in ["userid", "sessionid", "action", "url", "logtime", "payment_method", "logdate", "location"]
)


def _literal_cart_join(events, key):
    """Four per-action counts joined on the key, the way the report is defined."""
    from pyspark.sql import functions as F

    keyed = events.withColumn("item", F.substring_index("url", "?", -1))
    parts = [
        keyed.where(F.col("action") == a).groupBy(key).count().withColumnRenamed("count", f"{a}_count")
        for a in ["view", "addtocart", "removefromcart", "purchase"]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, key, "inner")
    return out


@pytest.mark.parametrize("key", ["item", "userid"])
def test_one_pass_cart_report_equals_the_joins(spark, data_root, key):
    from tests.oracle import rows_of_spark

    events = jobs.click_log(spark, os.path.join(data_root, "odd"))
    one_pass = reports.cart_analysis(events, key)
    assert rows_of_spark(one_pass) == rows_of_spark(_literal_cart_join(events, key))


def test_count_reports_sum_to_their_rows(spark, data_root):
    from pyspark.sql import functions as F

    events = jobs.click_log(spark, os.path.join(data_root, "odd"))
    rows = events.count()
    assert reports.active_users(events).agg(F.sum("count")).first()[0] == rows
    assert reports.weekday_traffic(events).agg(F.sum("count")).first()[0] == rows
    located = events.where(F.col("location").isNotNull()).count()
    assert reports.location_traffic(events).agg(F.sum("traffic_count")).first()[0] == located


EMPTY_CASES = [
    (reports.enriched_events, 10),
    (reports.location_traffic, 2),
    (reports.active_users, 2),
    (reports.item_visits, 2),
    (reports.weekday_traffic, 2),
    (reports.item_cart_analysis, 5),
    (reports.user_cart_analysis, 5),
    (reports.item_cart_outer, 5),
    (reports.url_action_counts, 3),
    (rankings.top_cart_items, 6),
    (rankings.top_users_per_location, 4),
]


@pytest.mark.parametrize("build,width", EMPTY_CASES, ids=[c[0].__name__ for c in EMPTY_CASES])
def test_empty_input_gives_empty_report_with_schema(spark, build, width):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    out = build(empty)
    assert out.count() == 0
    assert len(out.columns) == width
