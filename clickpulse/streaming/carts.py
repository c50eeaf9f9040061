"""Reminders for shoppers who left goods in their cart and stayed away.

The store keeps, per shopper, time slice and item, the first and last click and
the last action that changed the item's place in the cart.  These are minima and
maxima, so clicks may arrive late, in any order and more than once: the store
ends up the same.  A slice is as wide as the pause that makes a shopper idle, so
no such pause lies within one, and slices say all that reminders need.

Each micro-batch adds one part.  Part ``n`` also takes in the parts before it
that the lowest set bit of ``n`` spans, so the store is always read from a
number of parts that grows with the logarithm of ``n`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import item_of
from clickpulse.streaming.ingest import _read_or_empty, run_until_caught_up

CLICKS = "click_id bigint, userid string, clicked_at timestamp, action string, url string"
ACTIVITY = (
    "userid string, slice bigint, item string, first_t bigint, last_t bigint, "
    "change struct<t: bigint, click_id: bigint, added: boolean>"
)


def click_stream(spark: SparkSession, source: str, base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of timed clicks from Parquet files under ``source``."""
    reader = spark.readStream.schema(CLICKS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _folded(activity: DataFrame) -> DataFrame:
    return activity.groupBy("userid", "slice", "item").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.max("change").alias("change")
    )


def _parts_up_to(n: int) -> list[int]:
    """The parts that together hold everything of parts 1 to ``n``."""
    parts = []
    while n > 0:
        parts.append(n)
        n -= n & -n
    return parts


class CartReminders:
    """Idle carts kept current under ``root`` while clicks stream in."""

    def __init__(self, spark: SparkSession, root: str, idle_hours: int = 24):
        self.spark = spark
        self.root = root.rstrip("/")
        self.idle = idle_hours * 3_600_000_000

    def _activity_of(self, clicks: DataFrame) -> DataFrame:
        """Activity per shopper, slice and item; clicks that leave the cart as it is have a null item."""
        t = F.unix_micros("clicked_at")
        changes = F.col("action").isin("addtocart", "removefromcart", "purchase") & F.col("url").isNotNull()
        change = F.struct(t.alias("t"), "click_id", (F.col("action") == "addtocart").alias("added"))
        return _folded(
            clicks.where(F.col("userid").isNotNull() & F.col("clicked_at").isNotNull()).select(
                "userid",
                F.floor(t / self.idle).alias("slice"),
                F.when(changes, item_of()).alias("item"),
                t.alias("first_t"),
                t.alias("last_t"),
                F.when(changes, change).alias("change"),
            )
        )

    def _parts(self, numbers: list[int]) -> DataFrame:
        stored = _read_or_empty(self.spark, f"{self.root}/activity", f"{ACTIVITY}, part bigint")
        return stored.where(F.col("part").isin(numbers)).drop("part")

    def _write_epoch(self, clicks: DataFrame, epoch: int) -> None:
        part = epoch + 1
        taken_in = [p for p in _parts_up_to(part - 1) if p > part - (part & -part)]
        rows = self._activity_of(clicks)
        if taken_in:
            rows = _folded(rows.union(self._parts(taken_in)))
        (
            rows.withColumn("part", F.lit(part).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(f"{self.root}/activity")
        )

    def follow(self, clicks: DataFrame) -> None:
        """Takes in everything that the stream has now and that was not taken in before."""
        run_until_caught_up(clicks.writeStream.foreachBatch(self._write_epoch), f"{self.root}/checkpoint")

    def reminders(self) -> DataFrame:
        """One row per pause with goods in the cart: userid, idle_since and the sorted items.

        A shopper's last click counts as the start of a pause; to remind only
        those who have stayed away long enough, keep the rows whose
        ``idle_since`` is that long ago.
        """
        stored = _read_or_empty(self.spark, f"{self.root}/activity", f"{ACTIVITY}, part bigint")
        activity = _folded(self._parts(_parts_up_to(stored.agg(F.max("part")).first()[0] or 0)))

        by_slice = Window.partitionBy("userid").orderBy("slice")
        slices = activity.groupBy("userid", "slice").agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
        returns = F.coalesce(F.col("first_t") - F.lag("last_t").over(by_slice) >= self.idle, F.lit(True))
        visits = slices.withColumn("returns", returns.cast("int")).select(
            "userid", "slice", "last_t", F.sum("returns").over(by_slice).alias("visit")
        )
        ends = visits.groupBy("userid", "visit").agg(F.max("last_t").alias("idle_since"))
        last = visits.groupBy("userid").agg(F.max("visit").alias("last_visit"))

        # The last change of an item in a visit holds until the visit with its next change.
        changed = (
            activity.where(F.col("change").isNotNull())
            .join(visits.drop("last_t"), ["userid", "slice"])
            .groupBy("userid", "item", "visit")
            .agg(F.max("change").alias("change"))
        )
        by_visit = Window.partitionBy("userid", "item").orderBy("visit")
        held = changed.withColumn("until", F.lead("visit").over(by_visit) - 1).where("change.added").join(last, "userid")
        within = held.select("userid", "item", F.explode(F.sequence("visit", F.coalesce("until", "last_visit"))).alias("visit"))
        carts = within.groupBy("userid", "visit").agg(F.array_sort(F.collect_list("item")).alias("items"))
        return carts.join(ends, ["userid", "visit"]).select("userid", F.timestamp_micros("idle_since").alias("idle_since"), "items")


IDLE_CARTS_SQL = """
WITH clicks AS (
  SELECT DISTINCT click_id, userid, clicked_at, action, split_part(url, '?', -1) AS item
  FROM timed_clicks WHERE userid IS NOT NULL AND clicked_at IS NOT NULL),
followed AS (
  SELECT *, lead(clicked_at) OVER (PARTITION BY userid ORDER BY clicked_at, click_id) AS next_at FROM clicks),
pauses AS (
  SELECT userid, clicked_at AS idle_since FROM followed
  WHERE next_at IS NULL OR epoch_us(next_at) - epoch_us(clicked_at) >= 86400000000),
changes AS (
  SELECT *, lead(clicked_at) OVER (PARTITION BY userid, item ORDER BY clicked_at, click_id) AS changed_at
  FROM clicks WHERE item IS NOT NULL AND action IN ('addtocart', 'removefromcart', 'purchase'))
SELECT p.userid, p.idle_since, list(c.item ORDER BY c.item) AS items
FROM pauses p JOIN changes c
  ON c.userid = p.userid AND c.action = 'addtocart' AND c.clicked_at <= p.idle_since
 AND (c.changed_at IS NULL OR c.changed_at > p.idle_since)
GROUP BY ALL
"""
