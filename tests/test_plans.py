"""Physical-plan shape of the reports: the properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from clickpulse import jobs
from clickpulse.operators import activity, rankings, reports
from clickpulse.sources import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def events(spark, data_root):
    return jobs.click_log(spark, os.path.join(data_root, "sf0.01"))


REPORT_BUILDERS = [
    reports.location_traffic,
    reports.active_users,
    reports.item_visits,
    reports.weekday_traffic,
    reports.item_cart_analysis,
    reports.user_cart_analysis,
    reports.item_cart_outer,
    rankings.top_cart_items,
    rankings.top_users_per_location,
    activity.daily_traffic,
    activity.rolling_7day_location_traffic,
]


@pytest.mark.parametrize("build", REPORT_BUILDERS, ids=[b.__name__ for b in REPORT_BUILDERS])
def test_no_python_evaluation(events, build):
    plan = _plan(build(events))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("build", [reports.item_cart_analysis, reports.user_cart_analysis])
def test_cart_reports_scan_once_and_shuffle_once(events, build):
    plan = _plan(build(events))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "In(action, [addtocart,purchase,removefromcart,view])" in plan


def test_top_k_uses_no_global_sort(events):
    for build in (rankings.top_users, rankings.top_cart_items, rankings.top_locations, rankings.top_weekdays):
        plan = _plan(build(events))
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan


def test_top_k_per_group_limits_before_the_shuffle(events):
    plan = _plan(rankings.top_users_per_location(events))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_needed_columns(events):
    plan = _plan(reports.location_traffic(events))
    assert "ReadSchema: struct<location:string>" in plan


def test_landed_line_parse_stays_in_the_jvm(spark, data_root):
    lines = jobs.landing_lines(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(landing.loadable_events(lines))
    assert "EvalPython" not in plan
    assert plan.count("json_object_keys") + plan.count("jsonObjectKeys") >= 1
