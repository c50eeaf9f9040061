"""The daily refresh and report publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.operators import reports
from clickpulse.sources.tables import publish, scratch_dir, scratch_table
from tests import brute
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_reports_summarise_the_load(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.report: (r.row_count, r.events) for r in jobs.refresh_reports(spark, d).collect()}
    loaded = spark.createDataFrame(
        [tuple(k) for k, n in brute.loaded_rows(
            duck(d).execute("SELECT line_id, batch, line FROM landing_lines").fetchall()
        ).items() for _ in range(n)],
        ", ".join(f"{c} string" for c in brute.COLUMNS),
    )
    # the loaded table keeps an empty location as null (its partition folder)
    loaded = loaded.withColumn("location", F.when(F.col("location") != "", F.col("location")))
    assert set(got) == {"location_traffic", "active_users", "item_visits", "weekday_traffic",
                        "item_cart_analysis", "user_cart_analysis"}
    assert got["active_users"] == (reports.active_users(loaded).count(), loaded.count())
    assert got["location_traffic"][1] == loaded.where("location IS NOT NULL").count()
    assert got["weekday_traffic"][1] == loaded.count()
    cart = reports.item_cart_analysis(loaded)
    total = cart.selectExpr("sum(view_count + addtocart_count + removefromcart_count + purchase_count)").first()[0]
    assert got["item_cart_analysis"] == (cart.count(), total or 0)


def test_publish_replaces_content(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert_same(jobs.publish_report(spark, d), duck(d), reports.ACTIVE_USERS_SQL)
    name, path = scratch_table("report"), scratch_dir(spark, "report")
    events = jobs.click_log(spark, d)
    publish(reports.active_users(events), name, path)
    empty = publish(reports.active_users(events.where("false")), name, path)
    assert empty.count() == 0
    assert empty.schema.simpleString() == "struct<userid:string,count:bigint>"


def test_command_line_lists_every_job():
    from clickpulse.__main__ import job_names

    names = job_names()
    assert "top_cart_items" in names and "daily_click_run" in names
    assert "click_log" in names and len(names) >= 80
