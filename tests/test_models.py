"""Shopper models: nearest-center segments, unbought recommendations, held-out propensity."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.operators import models
from clickpulse.operators.ids import dense_ids


def test_dense_ids_are_a_permutation(spark):
    df = spark.range(5000).select((F.col("id") % 1234).cast("string").alias("k"))
    ids = dense_ids(df, "k", "kid", buckets=16).collect()
    assert sorted(r.kid for r in ids) == list(range(1234))
    assert len({r.k for r in ids}) == 1234


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_assign_the_nearest_center(spark, data_root, folder):
    segments, centers = models.user_segments(jobs.click_log(spark, os.path.join(data_root, folder)))
    cs = {r.segment: [r[c] for c in models.SHARE_COLUMNS] for r in centers.collect()}
    rows = segments.collect()
    users = (
        jobs.click_log(spark, os.path.join(data_root, folder))
        .where(F.col("userid").isNotNull() & F.col("action").isin(["view", "addtocart", "removefromcart", "purchase"]))
        .select("userid").distinct().count()
    )
    assert len(rows) == users
    for r in rows:
        x = [r[c] for c in models.SHARE_COLUMNS]
        assert abs(sum(x) - 1.0) < 1e-9
        dist = {s: sum((a - b) ** 2 for a, b in zip(x, c)) for s, c in cs.items()}
        assert dist[r.segment] <= min(dist.values()) + 1e-9


def test_recommendations_skip_bought_items(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    recs = jobs.item_recommendations(spark, d)
    events = jobs.click_log(spark, d)
    bought = (
        events.where((F.col("action") == "purchase") & F.col("userid").isNotNull() & F.col("url").isNotNull())
        .select("userid", F.substring_index("url", "?", -1).alias("item"))
        .distinct()
    )
    assert recs.join(bought, ["userid", "item"]).count() == 0
    per_user = recs.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), F.collect_set("rank").alias("ranks"))
    assert per_user.where(F.col("n") > 5).count() == 0
    assert per_user.where(F.size("ranks") != F.col("n")).count() == 0


def test_recommendations_follow_taste_groups(spark):
    # made-up clicks for the test: two groups of shoppers with disjoint tastes
    rows = []
    for u in range(40):
        group = "a" if u < 20 else "b"
        for i in range(4):
            item = f"{group}{i}"
            if (u + i) % 4 != 0:
                rows.append((f"u{u}", f"h/view/item?{item}", "view"))
                rows.append((f"u{u}", f"h/addtocart/item?{item}", "addtocart"))
    events = spark.createDataFrame(rows, "userid string, url string, action string")
    recs = models.item_recommendations(events, k=1, rank=4)
    top = {r.userid: r.item for r in recs.collect()}
    hits = sum(1 for u, item in top.items() if item[0] == ("a" if int(u[1:]) < 20 else "b"))
    assert hits >= 0.9 * len(top)


def test_each_shopper_gets_the_best_unbought_items(spark):
    # made-up ratings for the test: shopper 0 bought nearly everything
    rows = [(0, i, 5.0, 1) for i in range(30)] + [(0, i, 1.0, 0) for i in range(30, 40)]
    rows += [(u, (u * 7 + n) % 40, 1.0 + n, int(n < u % 4)) for u in range(1, 30) for n in range(6)]
    ratings = spark.createDataFrame(rows, "uid int, iid int, strength double, bought int")
    models.ensure_checkpoint_dir(spark)
    model = ALS(userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=4, seed=1).fit(ratings)
    bought = {u: {i for v, i, _, b in rows if v == u and b} for u in range(30)}
    offered = {r.uid: r["count"] for r in models.offered_items(model, ratings, 3).groupBy("uid").count().collect()}
    assert all(3 + len(bought[u]) <= n <= 3 + max(1, 2 * len(bought[u])) for u, n in offered.items() if u)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    got = {(r.uid, r["rank"]): r.score for r in models.best_unbought(model, ratings, 3).collect()}
    want = {}
    for u, f in users.items():
        scores = sorted((float(f @ g) for i, g in items.items() if i not in bought[u]), reverse=True)
        want |= {(u, n + 1): s for n, s in enumerate(scores[:3])}
    assert got == pytest.approx(want, abs=1e-5)


def test_features_ignore_what_happens_after_the_day(spark, data_root):
    events = jobs.click_log(spark, os.path.join(data_root, "sf0.001"))
    day = dt.date(2026, 6, 1)
    known = ["userid", *models.PROPENSITY_FEATURES]
    whole = models.shopper_snapshot(events, day).where("known").select(known)
    cut = models.shopper_snapshot(events.where(F.col("logdate") <= "2026-06-01"), day).where("known").select(known)
    assert whole.count() > 0
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_propensity_beats_chance_on_held_out_shoppers(spark, data_root):
    events = jobs.click_log(spark, os.path.join(data_root, "sf0.1"))
    as_of = dt.date(2026, 8, 1)
    scores, model = models.purchase_propensity(events, as_of)
    assert scores.where("propensity IS NULL OR propensity < 0 OR propensity > 1").count() == 0
    assert scores.count() == events.select("userid").where("userid IS NOT NULL").distinct().count()
    later = models.shopper_snapshot(events, as_of).where("known AND held_out").select("userid", "label")
    rows = later.join(scores, "userid").select("label", "propensity").toPandas()
    ranks, bought = rows["propensity"].rank(), rows["label"] == 1
    auc = (ranks[bought].mean() - (bought.sum() + 1) / 2) / (~bought).sum()
    assert auc > 0.55
