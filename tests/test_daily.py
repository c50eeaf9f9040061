"""The daily job end to end, including a stop and a failure with resumption."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.plans import daily
from clickpulse.sources.tables import scratch_dir, scratch_table


def _run(spark, data_dir, landed=None):
    name = scratch_table("daily_case")
    workspace = scratch_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{workspace}/db'")
    lines = landed if landed is not None else jobs.landing_lines(spark, data_dir)
    return daily.DailyRun(
        spark=spark,
        workspace=workspace,
        runner="r1",
        word_lists=jobs.read_table(spark, data_dir, "word_lists"),
        landed=lines,
        as_of=dt.date(2026, 9, 2),
        seed=7,
        events_per_batch=500,
        database=name,
    )


def test_stop_then_resume(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    run = _run(spark, d)
    first = run.run(last_step=5)
    assert sorted(r.step for r in first.collect()) == [1, 2, 3, 4, 5]
    assert all(r.ok for r in first.collect())
    assert run.resume_step() == 6
    second = run.run()
    assert sorted(r.step for r in second.collect()) == [6, 7, 8, 9, 10, 11]
    assert all(r.ok for r in second.collect())
    assert run.resume_step() == 1
    charts = spark.table(f"{run.database}.chart_data")
    assert {r.report for r in charts.select("report").distinct().collect()} == set(daily.CHARTS)
    assert charts.where(F.col("rank") > 5).count() == 0
    loaded = spark.table(f"{run.database}.clickstream").count()
    assert loaded >= 500


def test_failure_is_logged_and_resumed(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    # the landed lines made unreadable for the test, so that archiving fails
    broken = jobs.landing_lines(spark, d).withColumn(
        "line", F.when(F.col("line_id") > 0, F.raise_error(F.lit("disk gone"))).otherwise(F.col("line"))
    )
    run = _run(spark, d, landed=broken)
    with pytest.raises(Exception):
        run.run()
    log = run.run_log().orderBy("line_no").collect()
    assert log[-1].text.startswith("Error:")
    assert run.resume_step() == 2
    run.landed = jobs.landing_lines(spark, d)
    steps = run.run().collect()
    assert sorted(r.step for r in steps) == list(range(2, 12))
