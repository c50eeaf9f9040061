"""Quality, activity and session jobs against DuckDB statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.functions.columns import EVENT_COLUMNS
from clickpulse.operators import activity, quality, sessions
from tests.oracle import assert_same, duck

CASES = [
    (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    (jobs.event_rule_violations, quality.EVENT_RULE_VIOLATIONS_SQL),
    (jobs.duplicate_events, quality.DUPLICATE_EVENTS_SQL),
    (jobs.dedup_click_log, quality.DEDUP_CLICK_LOG_SQL),
    (jobs.late_events, quality.LATE_EVENTS_SQL),
    (jobs.daily_traffic, activity.DAILY_TRAFFIC_SQL),
    (jobs.location_weekday_traffic, activity.LOCATION_WEEKDAY_TRAFFIC_SQL),
    (jobs.location_item_cart, activity.LOCATION_ITEM_CART_SQL),
    (jobs.item_conversion_rates, activity.ITEM_CONVERSION_RATES_SQL),
    (jobs.payment_method_mix, activity.PAYMENT_METHOD_MIX_SQL),
    (jobs.payment_method_by_location, activity.PAYMENT_METHOD_BY_LOCATION_SQL),
    (jobs.user_first_last_seen, activity.USER_FIRST_LAST_SEEN_SQL),
    (jobs.user_daily_activity, activity.USER_DAILY_ACTIVITY_SQL),
    (jobs.distinct_users_per_location, activity.DISTINCT_USERS_PER_LOCATION_SQL),
    (jobs.rolling_7day_location_traffic, activity.ROLLING_7DAY_LOCATION_TRAFFIC_SQL),
    (jobs.item_funnel_users, activity.ITEM_FUNNEL_USERS_SQL),
    (jobs.cart_abandoners, activity.CART_ABANDONERS_SQL),
    (jobs.weekly_cohort_retention, activity.WEEKLY_COHORT_RETENTION_SQL),
    (jobs.hourly_traffic, activity.HOURLY_TRAFFIC_SQL),
    (jobs.session_gap_sessions, sessions.SESSION_GAP_SESSIONS_SQL),
    (jobs.location_conversion_rates, activity.LOCATION_CONVERSION_RATES_SQL),
    (jobs.item_removal_rates, activity.ITEM_REMOVAL_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits=6)


@pytest.mark.parametrize("slice_seconds", [1, 60, 1800])
def test_session_boundaries_against_python(spark, slice_seconds):
    import random

    rng = random.Random(3)
    # made-up click times for the test, in microseconds
    rows = []
    for u in ["a", "b", "c"]:
        t = 1_700_000_000_000_000
        for _ in range(300):
            t += rng.choice([1, 59_000_000, 1_800_000_000, 1_800_000_001, 5_000_000_000, 30_000_000])
            rows.append((u, t))
            if rng.random() < 0.1:
                rows.append((u, t))
    clicks = spark.createDataFrame(rows, "userid string, t bigint")
    got = {
        (r.userid, r.session): (r.first_t, r.last_t, r.n)
        for r in sessions.session_slices(clicks, 1800, slice_seconds)
        .groupBy("userid", "session")
        .agg({"first_t": "min", "last_t": "max", "n": "sum"})
        .withColumnsRenamed({"min(first_t)": "first_t", "max(last_t)": "last_t", "sum(n)": "n"})
        .collect()
    }
    want = {}
    for u in ["a", "b", "c"]:
        ts = sorted(t for v, t in rows if v == u)
        session, start, prev, n = 0, None, None, 0
        for t in ts:
            if prev is None or t - prev > 1_800_000_000:
                if prev is not None:
                    want[(u, session)] = (start, prev, n)
                session, start, n = session + 1, t, 0
            prev, n = t, n + 1
        want[(u, session)] = (start, prev, n)
    assert got == want


def test_sessions_ignore_the_session_time_zone(spark, data_root):
    from tests.oracle import rows_of_spark

    events = jobs.click_log(spark, os.path.join(data_root, "odd"))
    before = spark.conf.get("spark.sql.session.timeZone")
    want = rows_of_spark(sessions.session_gap_sessions(events))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of_spark(sessions.session_gap_sessions(events))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want


@pytest.mark.parametrize("job", [quality.duplicate_events, quality.dedup_events, quality.column_profile])
def test_rare_values_are_not_collected_before_the_shuffle(spark, job):
    events = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in EVENT_COLUMNS])
    plan = job(events)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and "Aggregate" not in plan.split("Exchange hashpartitioning")[-1]
