"""The shop's traffic and cart reports.

Each report is a single grouped count over the click events.  Spark plans
every one as a partial (map-side) aggregate, one shuffle on the grouping
key and a final aggregate, so a hot shopper or location is pre-summed in
each task before anything moves.  Cart reports read only the four cart
actions, a filter that reaches the Parquet scan.

The ``*_SQL`` constants state the same reports in DuckDB's dialect over a
view named ``click_log``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import (
    CART_ACTIONS,
    EVENT_COLUMNS,
    all_cart_actions_present,
    cart_counts,
    item_of,
    weekday_of,
)
from clickpulse.functions.sql import item_sql, weekday_sql

_CART_IN = "('view', 'addtocart', 'removefromcart', 'purchase')"


def enriched_events(events: DataFrame) -> DataFrame:
    """Every event with its derived ``item`` and ``dayofweek``; rows kept 1:1."""
    return events.select(
        *EVENT_COLUMNS, item_of("url").alias("item"), weekday_of("logdate").alias("dayofweek")
    )


ENRICHED_EVENTS_SQL = f"""
SELECT userid, sessionid, action, url, logtime, payment_method, logdate, location,
       {item_sql()} AS item, {weekday_sql()} AS dayofweek
FROM click_log
"""


def location_traffic(events: DataFrame) -> DataFrame:
    """Events per location; rows without a location are left out."""
    return (
        events.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("traffic_count"))
    )


LOCATION_TRAFFIC_SQL = """
SELECT location, count(*) AS traffic_count
FROM click_log WHERE location IS NOT NULL GROUP BY location
"""


def active_users(events: DataFrame) -> DataFrame:
    """Events of any action per shopper; a null shopper is its own group."""
    return events.groupBy("userid").agg(F.count(F.lit(1)).alias("count"))


ACTIVE_USERS_SQL = """
SELECT userid, count(*) AS "count" FROM click_log GROUP BY userid
"""


def item_visits(events: DataFrame) -> DataFrame:
    """Visits per url containing ``view``, labelled with the url's item.

    A visit is decided on the url text, not on the action, and counted per
    url, so two urls naming one item give two rows.
    """
    return (
        events.where(F.col("url").contains("view"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(item_of("url").alias("product"), "count")
    )


ITEM_VISITS_SQL = f"""
SELECT {item_sql()} AS product, count(*) AS "count"
FROM click_log WHERE contains(url, 'view') GROUP BY url
"""


def weekday_traffic(events: DataFrame) -> DataFrame:
    """Events per weekday of ``logdate``; unreadable dates form a null group."""
    return events.groupBy(weekday_of("logdate").alias("dayofweek")).agg(
        F.count(F.lit(1)).alias("count")
    )


WEEKDAY_TRAFFIC_SQL = f"""
SELECT {weekday_sql()} AS dayofweek, count(*) AS "count" FROM click_log GROUP BY 1
"""


def cart_analysis(events: DataFrame, key: str) -> DataFrame:
    """Per ``key`` ("item" or "userid"), the four cart-action counts.

    Only keys that saw all four actions are kept, as an inner join of four
    per-action counts would.  Built as one aggregate: one scan and one
    shuffle instead of four aggregates and three joins.
    """
    if key == "item":
        keyed = events.where(F.col("url").isNotNull()).select(item_of("url").alias("item"), "action")
    else:
        keyed = events.where(F.col(key).isNotNull()).select(key, "action")
    return (
        keyed.where(F.col("action").isin(CART_ACTIONS))
        .groupBy(key)
        .agg(*cart_counts())
        .where(all_cart_actions_present())
    )


def item_cart_analysis(events: DataFrame) -> DataFrame:
    """Cart-action counts per item, for items with all four actions."""
    return cart_analysis(events, "item")


def user_cart_analysis(events: DataFrame) -> DataFrame:
    """Cart-action counts per shopper, for shoppers with all four actions."""
    return cart_analysis(events, "userid")


def _cart_sql(key_expr: str, key: str, where: str) -> str:
    return f"""
SELECT {key_expr} AS {key},
       count(*) FILTER (WHERE action = 'view') AS view_count,
       count(*) FILTER (WHERE action = 'addtocart') AS addtocart_count,
       count(*) FILTER (WHERE action = 'removefromcart') AS removefromcart_count,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count
FROM click_log WHERE {where} GROUP BY 1
HAVING least(view_count, addtocart_count, removefromcart_count, purchase_count) > 0
"""


ITEM_CART_ANALYSIS_SQL = _cart_sql(item_sql(), "item", "url IS NOT NULL")
USER_CART_ANALYSIS_SQL = _cart_sql("userid", "userid", "userid IS NOT NULL")


def url_action_counts(events: DataFrame) -> DataFrame:
    """Rows per (url, cart action), labelled with the url's item."""
    return (
        events.where(F.col("action").isin(CART_ACTIONS))
        .groupBy("url", "action")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(item_of("url").alias("item"), "action", "count")
    )


URL_ACTION_COUNTS_SQL = f"""
SELECT {item_sql()} AS item, action, count(*) AS "count"
FROM click_log WHERE action IN {_CART_IN} GROUP BY url, action
"""


def action_counts(events: DataFrame, key: str) -> DataFrame:
    """Rows per (``key``, cart action); a null key is its own group."""
    keyed = events.select(item_of("url").alias("item"), "action") if key == "item" else events
    return (
        keyed.where(F.col("action").isin(CART_ACTIONS))
        .groupBy(key, "action")
        .agg(F.count(F.lit(1)).alias("count"))
    )


ITEM_ACTION_COUNTS_SQL = f"""
SELECT {item_sql()} AS item, action, count(*) AS "count"
FROM click_log WHERE action IN {_CART_IN} GROUP BY 1, 2
"""

USER_ACTION_COUNTS_SQL = f"""
SELECT userid, action, count(*) AS "count"
FROM click_log WHERE action IN {_CART_IN} GROUP BY 1, 2
"""


def item_cart_outer(events: DataFrame) -> DataFrame:
    """Each viewed url's item beside the other actions' per-url counts.

    Rows are counted per (url, action).  Every view group is left-joined,
    on item, to the add, removal and purchase groups naming the same item;
    a missing action gives null and several urls of one item multiply rows.
    The joined inputs are per-url aggregates, never raw events.
    """
    per_url = (
        events.where(F.col("url").isNotNull() & F.col("action").isin(CART_ACTIONS))
        .groupBy("url", "action")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(item_of("url").alias("item"), "action", "n")
    )

    def side(action: str) -> DataFrame:
        return per_url.where(F.col("action") == action).select(
            "item", F.col("n").alias(f"{action}_count")
        )

    return (
        side("view")
        .join(side("addtocart"), "item", "left")
        .join(side("removefromcart"), "item", "left")
        .join(side("purchase"), "item", "left")
        .select("item", *[f"{a}_count" for a in CART_ACTIONS])
    )


ITEM_CART_OUTER_SQL = f"""
WITH per_url AS (
  SELECT {item_sql()} AS item, action, count(*) AS n
  FROM click_log WHERE url IS NOT NULL AND action IN {_CART_IN} GROUP BY url, action)
SELECT v.item, v.n AS view_count, a.n AS addtocart_count,
       r.n AS removefromcart_count, p.n AS purchase_count
FROM (SELECT * FROM per_url WHERE action = 'view') v
LEFT JOIN (SELECT * FROM per_url WHERE action = 'addtocart') a ON a.item = v.item
LEFT JOIN (SELECT * FROM per_url WHERE action = 'removefromcart') r ON r.item = v.item
LEFT JOIN (SELECT * FROM per_url WHERE action = 'purchase') p ON p.item = v.item
"""
