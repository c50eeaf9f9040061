"""Ranked reports, traffic alerts, days to purchase and corrected reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickpulse import jobs
from clickpulse.operators import drift, periods, positions, trends
from clickpulse.plans import corrections
from tests import brute
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (jobs.ranked_reports, positions.RANKED_REPORTS_SQL),
    (jobs.location_traffic_alerts, trends.LOCATION_TRAFFIC_ALERTS_SQL),
    (jobs.days_to_purchase, trends.DAYS_TO_PURCHASE_SQL),
    (jobs.sql_period_reports, periods.SQL_PERIOD_REPORTS_SQL),
    (jobs.correct_late_reports, corrections.CORRECT_LATE_REPORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits=6)


def test_ranked_tables_are_stored_in_order(spark, data_root, tmp_dir):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "click_log.parquet"))

    def publish(rows, report):
        rows.write.parquet(f"{tmp_dir}/{report}")
        return spark.read.parquet(f"{tmp_dir}/{report}")

    positions.ranked_reports(events, publish)
    for report in ("active_users", "item_visits", "weekday_traffic"):
        folder = f"{tmp_dir}/{report}"
        files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        stored = [p for f in files for p in pq.read_table(f"{folder}/{f}").column("position").to_pylist()]
        assert stored == list(range(1, len(stored) + 1)) and stored


def test_days_without_events_can_be_alerts(spark):
    first = dt.date(2026, 1, 1)
    # Made-up traffic: steady days, a gap, a day one event off, and a location with too few days.
    days = [first + dt.timedelta(days=i) for i in range(32) if i != 28]
    rows = [("steady", str(d)) for d in days for _ in range(3)] + [("short", str(d)) for d in days[:28]] + [("steady", "2026-02-30"), (None, "2026-01-29")]
    found = rows_of_spark(trends.location_traffic_alerts(spark.createDataFrame(rows, "location string, logdate string")))
    assert found == {("steady", first + dt.timedelta(days=28), 0, 3.0, "low"): 1}


def test_only_days_of_late_files_are_rewritten(spark, tmp_dir):
    line = '{"location": "Eastbrook"}'
    lines = [(i, f"{20 + i // 10:02}-08-2026_05", line) for i in range(30)]
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)

    sent = [
        ("20-08-2026_05", 0, 4, at(20, 6)),
        ("20-08-2026_05", 3, 9, at(21, 2)),
        ("21-08-2026_05", 10, 14, at(21, 6)),
        ("21-08-2026_05", 12, 18, at(23, 6)),
        ("21-08-2026_05", 10, 14, at(24, 6)),
        ("22-08-2026_05", 20, 29, at(23, 3)),
    ]
    lines = spark.createDataFrame(lines, "line_id long, batch string, line string")
    sent = spark.createDataFrame(sent, "batch string, first_line_id long, last_line_id long, arrived_at timestamp")
    reports = corrections.LocationReports(spark, f"{tmp_dir}/reports")

    def files(day: int) -> list[str]:
        folder = f"{tmp_dir}/reports/landing_day=2026-08-{day}"
        return sorted(os.listdir(folder)) if os.path.exists(folder) else []

    reports.publish(lines, sent)
    before = {day: files(day) for day in (20, 21, 22)}
    assert before[20] and before[21] and not before[22]
    assert reports.correct(lines, sent) == [dt.date(2026, 8, 21), dt.date(2026, 8, 22)]
    assert files(20) == before[20] and files(21) != before[21]
    want = {(dt.date(2026, 8, 20), "Eastbrook", 10, 10): 1, (dt.date(2026, 8, 21), "Eastbrook", 5, 9): 1, (dt.date(2026, 8, 22), "Eastbrook", 0, 10): 1}
    assert rows_of_spark(reports.read()) == want
    assert reports.correct(lines, sent, since=at(24, 7)) == []
    reports.correct(lines, sent)
    assert rows_of_spark(reports.read()) == want


def test_reports_answer_to_sql(spark, tmp_dir):
    # Made-up events around the edges of a span.
    rows = [("ann", "2026-03-04"), ("ann", "2026-03-05"), (None, "2026-04-01"), ("ann", "2026-04-02"), ("bo", "2026-02-30"), ("bo", None)]
    events = spark.createDataFrame([(u, d, "view", "u?a", "E") for u, d in rows], "userid string, logdate string, action string, url string, location string")
    periods.register_reports(events, f"{tmp_dir}/counts", "edge_")
    answer = spark.sql("SELECT * FROM edge_active_users(DATE '2026-03-05', DATE '2026-04-01')")
    assert answer.columns == ["userid", "count"] and rows_of_spark(answer) == {("ann", 1): 1, (None, 1): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_schema_drift_equals_plain_python(spark, data_root, folder):
    # Made-up lines: types change, keys repeat, and labels do not sort by time.
    made_up = [
        (1, "02-08-2026_10", '{"a": 1, "A": "x", "b": {"a": []}}'),
        (2, "02-08-2026_09", '{"a": 1.5e3, "a": "two", "b": null}'),
        (3, "01-09-2026_00", ' {"a": true, "b": [1], "c": {}} '),
        (4, "01-09-2026_00", "{}"),
        (5, "01-09-2026_00", "[1]"),
        (6, "01-09-2026_00", '{"a": 1} x'),
    ]
    lines = jobs.landing_lines(spark, os.path.join(data_root, folder)) if folder else spark.createDataFrame(made_up, "line_id long, batch string, line string")
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array", tuple: "object"}
    objects, found, first = Counter(), Counter(), {}
    for row in lines.collect():
        reason, pairs = brute.classify(row.line)
        if reason in (None, "duplicate_key"):
            objects[row.batch] += 1
            found.update({(row.batch, k, kinds[type(v)]) for k, v in pairs})
    def time(batch: str) -> dt.datetime:
        return dt.datetime.strptime(batch, "%d-%m-%Y_%H")

    for batch, *pair in found:
        first[tuple(pair)] = min(time(batch), first.get(tuple(pair), dt.datetime.max))
    want = Counter((b, k, t, n, objects[b], first[k, t] == time(b)) for (b, k, t), n in found.items())
    assert rows_of_spark(drift.batch_schema_drift(lines)) == want
