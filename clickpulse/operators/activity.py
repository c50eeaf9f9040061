"""Traffic and shopper-activity jobs over the loaded click events.

All of them are grouped counts.  Distinct counts are planned by Spark as a
two-level aggregate on (group, value), so a busy location or shopper is
spread over many tasks.  Windows only ever run over already aggregated
rows whose number per partition is bounded by the calendar (days or weeks
per location or shopper), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import (
    CART_ACTIONS,
    action_count,
    all_cart_actions_present,
    cart_counts,
    item_of,
    parse_day,
    weekday_of,
)
from clickpulse.functions.sql import day_sql, item_sql, weekday_sql



def daily_traffic(events: DataFrame) -> DataFrame:
    """Per log day (unreadable days as one null group): events, shoppers, purchases."""
    return events.groupBy(parse_day("logdate").alias("logdate")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("userid").alias("users"),
        action_count("purchase", "purchases"),
    )


DAILY_TRAFFIC_SQL = f"""
SELECT {day_sql()} AS logdate, count(*) AS events, count(DISTINCT userid) AS users,
       count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM click_log GROUP BY 1
"""


def location_weekday_traffic(events: DataFrame) -> DataFrame:
    """Events per (location, weekday); unreadable days give a null weekday."""
    return (
        events.where(F.col("location").isNotNull())
        .groupBy("location", weekday_of("logdate").alias("dayofweek"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


LOCATION_WEEKDAY_TRAFFIC_SQL = f"""
SELECT location, {weekday_sql()} AS dayofweek, count(*) AS "count"
FROM click_log WHERE location IS NOT NULL GROUP BY 1, 2
"""


def location_item_cart(events: DataFrame) -> DataFrame:
    """Cart-action counts per (location, item), for pairs with all four actions."""
    return (
        events.where(
            F.col("location").isNotNull() & F.col("url").isNotNull() & F.col("action").isin(CART_ACTIONS)
        )
        .groupBy("location", item_of("url").alias("item"))
        .agg(*cart_counts())
        .where(all_cart_actions_present())
    )


LOCATION_ITEM_CART_SQL = f"""
SELECT location, {item_sql()} AS item,
       count(*) FILTER (WHERE action = 'view') AS view_count,
       count(*) FILTER (WHERE action = 'addtocart') AS addtocart_count,
       count(*) FILTER (WHERE action = 'removefromcart') AS removefromcart_count,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count
FROM click_log WHERE location IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
HAVING least(view_count, addtocart_count, removefromcart_count, purchase_count) > 0
"""


def item_conversion_rates(events: DataFrame) -> DataFrame:
    """Per viewed item: views, purchases and purchases per view."""
    return (
        events.where(F.col("url").isNotNull() & F.col("action").isin("view", "purchase"))
        .groupBy(item_of("url").alias("item"))
        .agg(action_count("view", "views"), action_count("purchase", "purchases"))
        .where(F.col("views") >= 1)
        .withColumn("purchase_rate", F.col("purchases").cast("double") / F.col("views"))
    )


ITEM_CONVERSION_RATES_SQL = f"""
SELECT item, views, purchases, purchases::DOUBLE / views AS purchase_rate FROM (
  SELECT {item_sql()} AS item, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'purchase') AS purchases
  FROM click_log WHERE url IS NOT NULL GROUP BY 1) WHERE views >= 1
"""


def payment_method_mix(events: DataFrame) -> DataFrame:
    """Purchases per payment method (NA and null included) and their share."""
    per_method = (
        events.where(F.col("action") == "purchase")
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    total = per_method.select(F.sum("purchases")).scalar()
    return per_method.withColumn("share", F.col("purchases").cast("double") / total)


PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*) AS purchases,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM click_log WHERE action = 'purchase' GROUP BY 1
"""


def payment_method_by_location(events: DataFrame) -> DataFrame:
    """Purchases per (location, payment method)."""
    return (
        events.where((F.col("action") == "purchase") & F.col("location").isNotNull())
        .groupBy("location", "payment_method")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


PAYMENT_METHOD_BY_LOCATION_SQL = """
SELECT location, payment_method, count(*) AS purchases
FROM click_log WHERE action = 'purchase' AND location IS NOT NULL GROUP BY 1, 2
"""


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per shopper: first and last valid day, events and distinct active days."""
    return (
        events.where(F.col("userid").isNotNull())
        .withColumn("_d", parse_day("logdate"))
        .groupBy("userid")
        .agg(
            F.min("_d").alias("first_date"),
            F.max("_d").alias("last_date"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("_d").alias("active_days"),
        )
    )


USER_FIRST_LAST_SEEN_SQL = f"""
SELECT userid, min(d) AS first_date, max(d) AS last_date, count(*) AS events,
       count(DISTINCT d) AS active_days
FROM (SELECT userid, {day_sql()} AS d FROM click_log WHERE userid IS NOT NULL) GROUP BY 1
"""


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per (shopper, valid day): events, views, adds and purchases."""
    return (
        events.where(F.col("userid").isNotNull())
        .withColumn("logdate", parse_day("logdate"))
        .where(F.col("logdate").isNotNull())
        .groupBy("userid", "logdate")
        .agg(
            F.count(F.lit(1)).alias("events"),
            action_count("view", "views"),
            action_count("addtocart", "adds"),
            action_count("purchase", "purchases"),
        )
    )


USER_DAILY_ACTIVITY_SQL = f"""
SELECT userid, d AS logdate, count(*) AS events,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'addtocart') AS adds,
       count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM (SELECT *, {day_sql()} AS d FROM click_log)
WHERE userid IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
"""


def distinct_users_per_location(events: DataFrame) -> DataFrame:
    """Per location: exact distinct shoppers and events."""
    return (
        events.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("events"))
    )


DISTINCT_USERS_PER_LOCATION_SQL = """
SELECT location, count(DISTINCT userid) AS users, count(*) AS events
FROM click_log WHERE location IS NOT NULL GROUP BY 1
"""


def rolling_7day_location_traffic(events: DataFrame) -> DataFrame:
    """Per location and active day: events that day and over the 7 days ending it.

    Events are first counted per (location, day); the seven-day sum is a
    range window over day numbers, so days without events count as zero.
    """
    per_day = (
        events.where(F.col("location").isNotNull())
        .withColumn("day", parse_day("logdate"))
        .where(F.col("day").isNotNull())
        .groupBy("location", "day")
        .agg(F.count(F.lit(1)).alias("events_day"))
    )
    w = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return per_day.withColumn("events_7d", F.sum("events_day").over(w))


ROLLING_7DAY_LOCATION_TRAFFIC_SQL = f"""
WITH per_day AS (
  SELECT location, d AS day, count(*) AS events_day
  FROM (SELECT location, {day_sql()} AS d FROM click_log)
  WHERE location IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT a.location, a.day, a.events_day, CAST(sum(b.events_day) AS BIGINT) AS events_7d
FROM per_day a JOIN per_day b
  ON a.location = b.location AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2, 3
"""


def item_funnel_users(events: DataFrame) -> DataFrame:
    """Per item: distinct viewers, adders, buyers and shoppers who did all three.

    Each (item, shopper) pair is reduced to three flags first, so a hot
    shopper contributes one row per item to the final count.
    """
    flags = (
        events.where(
            F.col("userid").isNotNull()
            & F.col("url").isNotNull()
            & F.col("action").isin("view", "addtocart", "purchase")
        )
        .groupBy(item_of("url").alias("item"), "userid")
        .agg(
            F.max((F.col("action") == "view").cast("int")).alias("v"),
            F.max((F.col("action") == "addtocart").cast("int")).alias("a"),
            F.max((F.col("action") == "purchase").cast("int")).alias("p"),
        )
    )
    return flags.groupBy("item").agg(
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("a").cast("bigint").alias("adders"),
        F.sum("p").cast("bigint").alias("buyers"),
        F.count_if((F.col("v") + F.col("a") + F.col("p")) == 3).alias("all_three"),
    )


ITEM_FUNNEL_USERS_SQL = f"""
SELECT item, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE a) AS adders,
       count(*) FILTER (WHERE p) AS buyers, count(*) FILTER (WHERE v AND a AND p) AS all_three
FROM (SELECT {item_sql()} AS item, userid, bool_or(action = 'view') AS v,
             bool_or(action = 'addtocart') AS a, bool_or(action = 'purchase') AS p
      FROM click_log WHERE userid IS NOT NULL AND url IS NOT NULL
        AND action IN ('view', 'addtocart', 'purchase') GROUP BY 1, 2)
GROUP BY 1
"""


def cart_abandoners(events: DataFrame) -> DataFrame:
    """Shoppers who added to cart but never purchased, with adds, removes, last add day."""
    per_user = (
        events.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            action_count("addtocart", "adds"),
            action_count("removefromcart", "removes"),
            action_count("purchase", "purchases"),
            F.max(F.when(F.col("action") == "addtocart", parse_day("logdate"))).alias("last_add_date"),
        )
    )
    return per_user.where((F.col("adds") >= 1) & (F.col("purchases") == 0)).select(
        "userid", "adds", "removes", "last_add_date"
    )


CART_ABANDONERS_SQL = f"""
SELECT userid, adds, removes, last_add_date FROM (
  SELECT userid, count(*) FILTER (WHERE action = 'addtocart') AS adds,
         count(*) FILTER (WHERE action = 'removefromcart') AS removes,
         count(*) FILTER (WHERE action = 'purchase') AS purchases,
         max(CASE WHEN action = 'addtocart' THEN {day_sql()} END) AS last_add_date
  FROM click_log WHERE userid IS NOT NULL GROUP BY 1)
WHERE adds >= 1 AND purchases = 0
"""


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Shoppers by the Monday of their first active week, active per later week.

    Events are reduced to distinct (shopper, week) pairs; the cohort of a
    shopper is the least week over their own pairs (one row per active
    week, a calendar-bounded window), and cohorts are then counted.
    """
    weeks = (
        events.where(F.col("userid").isNotNull())
        .withColumn("_d", parse_day("logdate"))
        .where(F.col("_d").isNotNull())
        .select("userid", F.date_trunc("week", "_d").cast("date").alias("week"))
        .distinct()
    )
    cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
    counts = (
        cohort.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return counts.withColumn("cohort_size", size)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT userid, CAST(date_trunc('week', d) AS DATE) AS week
  FROM (SELECT userid, {day_sql()} AS d FROM click_log)
  WHERE userid IS NOT NULL AND d IS NOT NULL),
cohorts AS (SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_week = c.cohort_week) AS cohort_size
FROM weeks w JOIN cohorts c USING (userid) GROUP BY 1, 2
"""


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events per hour of day as written in ``logtime`` (null when unreadable).

    Log times use a 12-hour clock without AM/PM, so hour h stands for both
    h a.m. and h p.m.; the report counts the hour exactly as written.
    """
    hour = F.when(
        F.col("logtime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
        F.substring("logtime", 12, 2).try_cast("int"),
    )
    return events.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))


HOURLY_TRAFFIC_SQL = """
SELECT CASE WHEN regexp_matches(logtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(substr(logtime, 12, 2) AS INTEGER) END AS hour,
       count(*) AS events
FROM click_log GROUP BY 1
"""


def location_conversion_rates(events: DataFrame) -> DataFrame:
    """Per location: views, adds, purchases, and purchases per view and per add.

    Rates are null where their base is zero.
    """
    counts = (
        events.where(F.col("location").isNotNull() & F.col("action").isin("view", "addtocart", "purchase"))
        .groupBy("location")
        .agg(action_count("view", "views"), action_count("addtocart", "adds"), action_count("purchase", "purchases"))
    )
    return counts.select(
        "location",
        "views",
        "adds",
        "purchases",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).alias("purchase_per_view"),
        F.when(F.col("adds") > 0, F.col("purchases") / F.col("adds")).alias("purchase_per_add"),
    )


LOCATION_CONVERSION_RATES_SQL = """
SELECT location, views, adds, purchases,
       CASE WHEN views > 0 THEN purchases::DOUBLE / views END AS purchase_per_view,
       CASE WHEN adds > 0 THEN purchases::DOUBLE / adds END AS purchase_per_add
FROM (SELECT location, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'addtocart') AS adds,
             count(*) FILTER (WHERE action = 'purchase') AS purchases
      FROM click_log WHERE location IS NOT NULL AND action IN ('view', 'addtocart', 'purchase') GROUP BY 1)
"""


def item_removal_rates(events: DataFrame) -> DataFrame:
    """Per item added to a cart at least once: adds, removals and removals per add."""
    counts = (
        events.where(F.col("url").isNotNull() & F.col("action").isin("addtocart", "removefromcart"))
        .groupBy(item_of("url").alias("item"))
        .agg(action_count("addtocart", "adds"), action_count("removefromcart", "removes"))
        .where(F.col("adds") >= 1)
    )
    return counts.withColumn("removal_rate", F.col("removes") / F.col("adds"))


ITEM_REMOVAL_RATES_SQL = f"""
SELECT item, adds, removes, removes::DOUBLE / adds AS removal_rate
FROM (SELECT {item_sql()} AS item, count(*) FILTER (WHERE action = 'addtocart') AS adds,
             count(*) FILTER (WHERE action = 'removefromcart') AS removes
      FROM click_log WHERE url IS NOT NULL AND action IN ('addtocart', 'removefromcart') GROUP BY 1)
WHERE adds >= 1
"""
