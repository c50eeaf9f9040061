"""Paths between viewed items, and reminders of idle carts from a stream of clicks."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from clickpulse import jobs
from clickpulse.operators import paths
from clickpulse.streaming import carts
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [(jobs.item_view_paths, paths.ITEM_VIEW_PATHS_SQL), (jobs.idle_cart_reminders, carts.IDLE_CARTS_SQL)]
START = dt.datetime(2026, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def made_up_clicks(seed: int, n: int = 400) -> list[tuple]:
    """Random clicks of three shoppers with ties, exact gaps, nulls and clicks sent twice."""
    draw = random.Random(seed)
    hours = sorted(draw.choice(range(0, 24 * 40, 4)) for _ in range(n))
    clicks = [
        (
            i,
            draw.choice(["ann", "bo", "", None]),
            draw.choice([START + dt.timedelta(hours=h)] * 20 + [None]),
            draw.choice(["view", "addtocart", "addtocart", "removefromcart", "purchase", "AddToCart", None]),
            draw.choice(["http://x/a?tea", "http://x/b?tea", "http://x/a?mug", "plain", "http://x/a?", None]),
        )
        for i, h in enumerate(hours)
        if draw.random() < 0.2
    ]
    clicks += draw.sample(clicks, 10)
    draw.shuffle(clicks)
    return clicks


def plain_reminders(clicks: list[tuple], idle: dt.timedelta) -> set[tuple]:
    found = set()
    known = sorted({c for c in clicks if c[1] is not None and c[2] is not None}, key=lambda c: (c[2], c[0]))
    for user in {c[1] for c in known}:
        own, cart = [c for c in known if c[1] == user], set()
        for i, (_, _, at, action, url) in enumerate(own):
            if url is not None and action == "addtocart":
                cart.add(url.rsplit("?", 1)[-1])
            elif url is not None and action in ("removefromcart", "purchase"):
                cart.discard(url.rsplit("?", 1)[-1])
            if cart and (i + 1 == len(own) or own[i + 1][2] - at >= idle):
                found.add((user, at, tuple(sorted(cart))))
    return found


@pytest.mark.parametrize("seed,waves", [(1, 1), (2, 3)])
def test_reminders_do_not_depend_on_arrival_or_restarts(spark, tmp_dir, seed, waves):
    clicks = made_up_clicks(seed)
    for wave in range(waves):
        # Each wave brings several files, read one by one, after a restart.
        part = spark.createDataFrame(clicks[wave::waves], carts.CLICKS)
        part.repartition(3).write.mode("append").parquet(f"{tmp_dir}/in")
        reminders = carts.CartReminders(spark, f"{tmp_dir}/store")
        reminders.follow(carts.click_stream(spark, f"{tmp_dir}/in", max_files_per_trigger=1))
    got = rows_of_spark(reminders.reminders())
    assert got and set(got) == plain_reminders(clicks, dt.timedelta(hours=24)) and max(got.values()) == 1


def test_no_clicks_give_no_reminders_and_no_paths(spark, tmp_dir):
    assert carts.CartReminders(spark, f"{tmp_dir}/store").reminders().isEmpty()
    assert paths.item_view_paths(spark.createDataFrame([], carts.CLICKS)).isEmpty()
