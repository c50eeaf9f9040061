"""Reports that compare days: unusual traffic, and the time from first view to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import item_of, parse_day
from clickpulse.functions.sql import day_sql, item_sql

# Days that a day is compared with, and how many times their spread it may differ.
DAYS_BEFORE = 28
SPREADS = 3


def location_traffic_alerts(events: DataFrame, days: int = DAYS_BEFORE, spreads: int = SPREADS) -> DataFrame:
    """Days on which a location had far more or fewer events than in the days before.

    Each location's days run from its first to its last event; those without
    events count as 0.  A day is an alert if it has ``days`` days before it and
    differs from their mean by more than ``spreads`` times their (population)
    standard deviation.  Both sides are compared as squared whole numbers, so
    rounding never decides.  Returns location, day, events, expected, direction.
    """
    counted = (
        events.select("location", parse_day("logdate").alias("day"))
        .dropna()
        .groupBy("location", "day")
        .agg(F.count("*").alias("events"))
    )
    calendar = counted.groupBy("location").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    number = F.coalesce("events", F.lit(0)).cast("long")
    before = Window.partitionBy("location").orderBy("day").rowsBetween(-days, -1)
    wide = F.col("events").cast("decimal(18,0)")
    series = (
        calendar.join(counted, ["location", "day"], "left")
        .withColumn("events", number)
        .select(
            "location",
            "day",
            "events",
            F.count("*").over(before).alias("n"),
            F.sum("events").over(before).alias("total"),
            F.sum(wide * wide).over(before).alias("squares"),
        )
        .where(F.col("n") == days)
    )
    off = (F.col("events") * days - F.col("total")).cast("decimal(18,0)")
    total = F.col("total").cast("decimal(18,0)")
    return series.where(off * off > spreads * spreads * (F.col("squares") * days - total * total)).select(
        "location",
        "day",
        "events",
        (F.col("total") / days).alias("expected"),
        F.when(off > 0, "high").otherwise("low").alias("direction"),
    )


LOCATION_TRAFFIC_ALERTS_SQL = f"""
WITH counted AS (
  SELECT location, {day_sql()} AS day, count(*) AS events
  FROM click_log WHERE location IS NOT NULL AND {day_sql()} IS NOT NULL GROUP BY ALL),
calendar AS (
  SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted GROUP BY location),
series AS (
  SELECT location, day, coalesce(events, 0) AS events,
         count(*) OVER w AS n, avg(coalesce(events, 0)) OVER w AS expected, stddev_pop(coalesce(events, 0)) OVER w AS spread
  FROM calendar LEFT JOIN counted USING (location, day)
  WINDOW w AS (PARTITION BY location ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT location, day, events, expected, CASE WHEN events > expected THEN 'high' ELSE 'low' END
FROM series WHERE n = 28 AND abs(events - expected) > 3 * spread + 1e-9
"""


def days_to_purchase(events: DataFrame) -> DataFrame:
    """Per item, the days from a shopper's first view to their first purchase on or after it.

    Shoppers who never viewed the item, or did not buy it from then on, do not
    count.  Returns item, buyers, same_day, median_days (exact) and mean_days.

    Each shopper and item needs one pass: the first view, and the distinct
    days of purchases, which the calendar bounds.
    """
    day = parse_day("logdate")
    pairs = (
        events.where(F.col("action").isin("view", "purchase"))
        .select("userid", item_of("url").alias("item"), "action", day.alias("day"))
        .dropna()
        .groupBy("userid", "item")
        .agg(
            F.min(F.when(F.col("action") == "view", F.col("day"))).alias("viewed"),
            F.collect_set(F.when(F.col("action") == "purchase", F.col("day"))).alias("bought"),
        )
        .withColumn("bought", F.array_min(F.filter("bought", lambda d: d >= F.col("viewed"))))
        .where("bought IS NOT NULL")
        .select("item", F.datediff("bought", "viewed").alias("days"))
    )
    return pairs.groupBy("item").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("days") == 0).alias("same_day"),
        F.percentile("days", 0.5).alias("median_days"),
        F.avg("days").alias("mean_days"),
    )


DAYS_TO_PURCHASE_SQL = f"""
WITH e AS (
  SELECT userid, {item_sql()} AS item, action, {day_sql()} AS day
  FROM click_log WHERE userid IS NOT NULL AND url IS NOT NULL AND {day_sql()} IS NOT NULL),
viewed AS (SELECT userid, item, min(day) AS first_view FROM e WHERE action = 'view' GROUP BY ALL),
pairs AS (
  SELECT item, userid, min(day) - first_view AS days
  FROM viewed JOIN e USING (userid, item) WHERE action = 'purchase' AND day >= first_view GROUP BY item, userid, first_view)
SELECT item, count(*), count(*) FILTER (WHERE days = 0), median(days), avg(days) FROM pairs GROUP BY item
"""
