"""Shopper models trained with Spark ML on per-shopper click summaries.

Every model reads one row per shopper (or per shopper and item), built by
grouped counts that pre-sum a hot shopper's clicks in each task.  Model
fitting is Spark ML's own distributed training; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window

from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, cart_counts, item_of, parse_day
from clickpulse.operators.ids import dense_ids
from clickpulse.sources.tables import ensure_checkpoint_dir


def action_mix(events: DataFrame) -> DataFrame:
    """Per shopper: the four cart-action counts, their total and their shares."""
    counts = (
        events.where(F.col("userid").isNotNull() & F.col("action").isin(CART_ACTIONS))
        .groupBy("userid")
        .agg(*cart_counts())
    )
    total = sum((F.col(f"{a}_count") for a in CART_ACTIONS), F.lit(0))
    return counts.withColumn("events", total).select(
        "userid",
        "events",
        *[(F.col(f"{a}_count") / F.col("events")).alias(f"{a}_share") for a in CART_ACTIONS],
    )


SHARE_COLUMNS = [f"{a}_share" for a in CART_ACTIONS]


def user_segments(events: DataFrame, k: int = 4, seed: int = 42):
    """Clusters shoppers by the shares of their four cart actions (k-means).

    Returns (segments, centers): segments has userid, segment, events and
    the four shares; centers has segment and the four center shares.
    """
    mix = action_mix(events)
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(mix)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    segments = model.transform(features).select(
        "userid", F.col("segment").cast("int").alias("segment"), "events", *SHARE_COLUMNS
    )
    spark = events.sparkSession
    centers = spark.createDataFrame(
        [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "segment int, " + ", ".join(f"{c} double" for c in SHARE_COLUMNS),
    )
    return segments, centers


# Implicit-feedback weight of each action when learning recommendations.
ACTION_WEIGHTS = {"view": 1.0, "addtocart": 3.0, "purchase": 5.0}


def offered_items(model, ratings: DataFrame, k: int) -> DataFrame:
    """Per shopper, enough of the model's best items to hold k unbought ones.

    Shoppers are grouped by the bits of their number of bought items: those
    who bought fewer than 2, 4, 8, ... items are offered that many more than
    ``k``.  A heavy buyer thus lengthens only the lists of similar shoppers.
    Returns uid, iid and score.
    """
    tiers = ratings.groupBy("uid").agg(F.length(F.bin(F.sum("bought"))).alias("tier")).checkpoint(eager=True)
    # One small number per tier, and no more tiers than a count has bits.
    present = [r.tier for r in tiers.select("tier").distinct().collect()]
    lists = [
        model.recommendForUserSubset(tiers.where(F.col("tier") == t).select("uid"), k + 2**t - 1) for t in present
    ]
    return reduce(DataFrame.unionByName, lists).select("uid", F.inline("recommendations")).withColumnRenamed(
        "rating", "score"
    )


def best_unbought(model, ratings: DataFrame, k: int) -> DataFrame:
    """Per shopper, the k best-scored items they have not bought: uid, iid, score, rank."""
    bought = ratings.where(F.col("bought") == 1).select("uid", "iid")
    best = Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("iid"))
    unbought = offered_items(model, ratings, k).join(bought, ["uid", "iid"], "left_anti")
    return unbought.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def item_recommendations(events: DataFrame, k: int = 5, rank: int = 10, seed: int = 42) -> DataFrame:
    """Per shopper, the k items they have not bought that the model ranks highest.

    An implicit-feedback ALS model learns from everyone's views, adds and
    purchases (weighted 1, 3, 5).
    """
    ensure_checkpoint_dir(events.sparkSession)
    weight = F.lit(None).cast("double")
    for action, w in ACTION_WEIGHTS.items():
        weight = F.when(F.col("action") == action, F.lit(w)).otherwise(weight)
    strength = (
        events.where(
            F.col("userid").isNotNull() & F.col("url").isNotNull() & F.col("action").isin(list(ACTION_WEIGHTS))
        )
        .groupBy("userid", item_of("url").alias("item"))
        .agg(F.sum(weight).alias("strength"), F.max((F.col("action") == "purchase").cast("int")).alias("bought"))
        .checkpoint(eager=True)
    )
    users = dense_ids(strength, "userid", "uid").checkpoint(eager=True)
    items = dense_ids(strength, "item", "iid").checkpoint(eager=True)
    ratings = (
        strength.join(users, "userid").join(items, "item").select("uid", "iid", "strength", "bought")
    ).checkpoint(eager=True)
    model = ALS(
        userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.1, alpha=1.0, seed=seed, coldStartStrategy="drop",
    ).fit(ratings)
    return best_unbought(model, ratings, k).join(users, "uid").join(items, "iid").select(
        "userid", F.col("rank").cast("int"), "item", F.col("score").cast("double")
    )


PROPENSITY_FEATURES = ["log_views", "log_adds", "log_removes", "log_purchases", "log_days", "add_ratio"]


def shopper_snapshot(events: DataFrame, day: dt.date, window_days: int = 60, horizon_days: int = 30) -> DataFrame:
    """What was known of each shopper at the end of ``day``, and whether they bought after it.

    Features count the clicks of the ``window_days`` days up to ``day``;
    ``label`` is 1 when the shopper bought in the ``horizon_days`` days after
    it.  ``known`` marks shoppers with any click up to ``day``.  Clicks
    without a readable date count for neither.
    """
    on, end = F.col("_d"), F.lit(day)
    past = (on <= end) & (on > F.date_sub(end, window_days))
    later = (on > end) & (on <= F.date_add(end, horizon_days))
    names = {"view": "views", "addtocart": "adds", "removefromcart": "removes", "purchase": "purchases"}
    per_user = (
        events.where(F.col("userid").isNotNull())
        .select("userid", "action", parse_day("logdate").alias("_d"))
        .groupBy("userid")
        .agg(
            *[F.count_if(past & (F.col("action") == a)).alias(n) for a, n in names.items()],
            F.count_distinct(F.when(past, on)).alias("active_days"),
            (F.count_if(on <= end) > 0).alias("known"),
            (F.count_if(later & (F.col("action") == "purchase")) > 0).cast("double").alias("label"),
        )
    )
    return per_user.select(
        "*",
        *[F.log1p(n).alias(f"log_{n}") for n in names.values()],
        F.log1p("active_days").alias("log_days"),
        (F.col("adds") / (F.col("views") + 1)).alias("add_ratio"),
        (F.pmod(F.xxhash64("userid"), F.lit(5)) == 0).alias("held_out"),
    )


def purchase_propensity(events: DataFrame, as_of: dt.date | None = None, horizon_days: int = 30):
    """Each shopper's chance to buy in the ``horizon_days`` days after ``as_of``.

    A logistic regression learns from the shoppers as they stood
    ``horizon_days`` before ``as_of`` whether they bought since, and is then
    applied to the shoppers as they stand at ``as_of``.  A fifth of them,
    ``held_out``, is not learned from.  Without ``as_of`` it is the day up to
    which 99.9 % of dated clicks lie, so that a few clicks dated in the future
    do not move it.  Returns (scores, model); scores has userid, views, adds,
    removes, purchases (of the last 60 days), held_out and propensity.
    """
    if as_of is None:
        days = events.select(F.unix_date(parse_day("logdate")).alias("d"))
        as_of = dt.date(1970, 1, 1) + dt.timedelta(days.agg(F.percentile_approx("d", 0.999, 10000)).first()[0])
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features")
    before = shopper_snapshot(events, as_of - dt.timedelta(horizon_days), horizon_days=horizon_days)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50).fit(
        assembler.transform(before.where("known AND NOT held_out"))
    )
    now = assembler.transform(shopper_snapshot(events, as_of, horizon_days=horizon_days))
    scores = model.transform(now).select(
        "userid", "views", "adds", "removes", "purchases", "held_out",
        vector_to_array("probability")[1].alias("propensity"),
    )
    return scores, model
