"""Where shoppers go next: steps from one viewed item to another within a session.

As with sessions, no task orders all clicks of one shopper.  Views are ordered
within short time slices, and each slice then passes its last view on to the
first view of the session's next slice that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import item_of
from clickpulse.operators.sessions import session_slices

# Width of the slices in which views are ordered one by one.
SLICE_SECONDS = 60


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Timed clicks with a shopper and a time, each click_id once."""
    return clicks.where(F.col("userid").isNotNull() & F.col("clicked_at").isNotNull()).dropDuplicates(["click_id"])


def item_view_paths(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per viewed item and the item viewed next: steps, and their share of the item's steps.

    Takes click_id, userid, clicked_at, action and url.  Sessions are split by
    clicks of any action.  Views of one item in a row count as one, and the
    last view of a session leads to null.
    """
    width = min(SLICE_SECONDS, gap_seconds)
    timed = distinct_clicks(clicks).select(
        "userid", "click_id", F.unix_micros("clicked_at").alias("t"), F.when(F.col("action") == "view", item_of()).alias("item")
    )
    views = timed.where(F.col("item").isNotNull()).withColumn("slice", F.floor(F.col("t") / (width * 1_000_000)))
    in_slice = Window.partitionBy("userid", "slice").orderBy("t", "click_id")
    followed = views.select(
        "userid",
        "slice",
        "item",
        F.lead("item").over(in_slice).alias("next_item"),
        F.when(F.row_number().over(in_slice) == 1, F.col("item")).alias("first_item"),
    )
    inside = followed.where("next_item != item").groupBy("item", "next_item").agg(F.count("*").alias("steps"))

    ends = followed.groupBy("userid", "slice").agg(
        F.max("first_item").alias("first_item"), F.max(F.when(F.col("next_item").isNull(), F.col("item"))).alias("item")
    )
    in_session = Window.partitionBy("userid", "session").orderBy("slice")
    across = (
        ends.join(session_slices(timed.select("userid", "t"), gap_seconds, width), ["userid", "slice"])
        .select("item", F.lead("first_item").over(in_session).alias("next_item"))
        .where("next_item IS NULL OR next_item != item")
        .groupBy("item", "next_item")
        .agg(F.count("*").alias("steps"))
    )
    steps = inside.union(across).groupBy("item", "next_item").agg(F.sum("steps").alias("steps"))
    totals = steps.groupBy("item").agg(F.sum("steps").alias("total"))
    return steps.join(totals, "item").select("item", "next_item", "steps", (F.col("steps") / F.col("total")).alias("share"))


ITEM_VIEW_PATHS_SQL = """
WITH clicks AS (
  SELECT DISTINCT click_id, userid, epoch_us(clicked_at) AS t, action, url
  FROM timed_clicks WHERE userid IS NOT NULL AND clicked_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY userid ORDER BY t, click_id) > 1800000000, true)::INT AS opens
  FROM clicks),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY userid ORDER BY t, click_id ROWS UNBOUNDED PRECEDING) AS session FROM marked),
viewed AS (
  SELECT userid, session, t, click_id, split_part(url, '?', -1) AS item
  FROM numbered WHERE action = 'view' AND url IS NOT NULL),
followed AS (
  SELECT item, lead(item) OVER (PARTITION BY userid, session ORDER BY t, click_id) AS next_item FROM viewed),
steps AS (
  SELECT item, next_item, count(*) AS steps FROM followed WHERE next_item IS DISTINCT FROM item GROUP BY ALL)
SELECT item, next_item, steps, steps / sum(steps) OVER (PARTITION BY item) AS share FROM steps
"""
