"""Chart data: the first rows of a report, and top-k within groups.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no global sort happens.  Ties are always
broken by the key, ascending by code point, with null last.

Top-k within groups ranks with ``row_number`` over a window and keeps
ranks up to k; Spark inserts a partial ``WindowGroupLimit`` before the
shuffle, so each task forwards at most k rows per group and a hot group
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, item_of, weekday_of
from clickpulse.functions.sql import item_sql, weekday_sql
from clickpulse.operators import reports


def top_k(report: DataFrame, metric: str, key: str, k: int = 5) -> DataFrame:
    """The k rows with the largest ``metric``; ties go to the smaller ``key``."""
    return report.orderBy(F.desc(metric), F.asc_nulls_last(key)).limit(k)


def with_cart_total(report: DataFrame) -> DataFrame:
    """Adds ``total``: the sum of the four cart counts, a missing count as 0."""
    total = sum((F.coalesce(F.col(f"{a}_count"), F.lit(0)) for a in CART_ACTIONS), F.lit(0))
    return report.withColumn("total", total.cast("bigint"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number ranks)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_users(events: DataFrame, k: int = 5) -> DataFrame:
    """The k shoppers with the most events (null shopper included)."""
    return top_k(reports.active_users(events), "count", "userid", k)


def top_weekdays(events: DataFrame, k: int = 5) -> DataFrame:
    """The k weekdays with the most events (unreadable dates as null)."""
    return top_k(reports.weekday_traffic(events), "count", "dayofweek", k)


def top_visited_items(events: DataFrame, k: int = 5) -> DataFrame:
    """The k most visited urls, labelled by item."""
    return top_k(reports.item_visits(events), "count", "product", k)


def top_locations(events: DataFrame, k: int = 5) -> DataFrame:
    """The k locations with the most events."""
    return top_k(reports.location_traffic(events), "traffic_count", "location", k)


def top_cart_items(events: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the most cart activity among items with all four actions."""
    return top_k(with_cart_total(reports.item_cart_analysis(events)), "total", "item", k)


def top_cart_users(events: DataFrame, k: int = 5) -> DataFrame:
    """The k shoppers with the most cart activity among those with all four actions."""
    return top_k(with_cart_total(reports.user_cart_analysis(events)), "total", "userid", k)


def _top_sql(report_sql: str, metric: str, key: str, k: int) -> str:
    return f"""
SELECT * FROM ({report_sql}) r
ORDER BY {metric} DESC, {key} ASC NULLS LAST LIMIT {k}
"""


TOP_USERS_SQL = _top_sql(reports.ACTIVE_USERS_SQL, '"count"', "userid", 5)
TOP_WEEKDAYS_SQL = _top_sql(reports.WEEKDAY_TRAFFIC_SQL, '"count"', "dayofweek", 5)
TOP_VISITED_ITEMS_SQL = _top_sql(reports.ITEM_VISITS_SQL, '"count"', "product", 5)
TOP_LOCATIONS_SQL = _top_sql(reports.LOCATION_TRAFFIC_SQL, "traffic_count", "location", 5)
_TOTAL = "view_count + addtocart_count + removefromcart_count + purchase_count"
TOP_CART_ITEMS_SQL = _top_sql(
    f"SELECT *, {_TOTAL} AS total FROM ({reports.ITEM_CART_ANALYSIS_SQL})", "total", "item", 5
)
TOP_CART_USERS_SQL = _top_sql(
    f"SELECT *, {_TOTAL} AS total FROM ({reports.USER_CART_ANALYSIS_SQL})", "total", "userid", 5
)


def top_users_per_location(events: DataFrame, k: int = 5) -> DataFrame:
    """Within each location, the k shoppers with the most events."""
    counts = (
        events.where(F.col("location").isNotNull() & F.col("userid").isNotNull())
        .groupBy("location", "userid")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(counts, ["location"], [F.desc("count"), F.asc("userid")], k)
    return ranked.select("location", F.col("rank").cast("int"), "userid", "count")


TOP_USERS_PER_LOCATION_SQL = """
SELECT location, CAST(rnk AS INTEGER) AS rank, userid, cnt AS "count" FROM (
  SELECT location, userid, cnt,
         row_number() OVER (PARTITION BY location ORDER BY cnt DESC, userid ASC) AS rnk
  FROM (SELECT location, userid, count(*) AS cnt FROM click_log
        WHERE location IS NOT NULL AND userid IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 5
"""


def top_items_per_weekday(events: DataFrame, k: int = 3) -> DataFrame:
    """Within each weekday, the k most viewed items."""
    views = (
        events.where((F.col("action") == "view") & F.col("url").isNotNull())
        .select(weekday_of("logdate").alias("dayofweek"), item_of("url").alias("item"))
        .where(F.col("dayofweek").isNotNull())
        .groupBy("dayofweek", "item")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = top_k_per_group(views, ["dayofweek"], [F.desc("views"), F.asc("item")], k)
    return ranked.select("dayofweek", F.col("rank").cast("int"), "item", "views")


TOP_ITEMS_PER_WEEKDAY_SQL = f"""
SELECT dayofweek, CAST(rnk AS INTEGER) AS rank, item, views FROM (
  SELECT dayofweek, item, views,
         row_number() OVER (PARTITION BY dayofweek ORDER BY views DESC, item ASC) AS rnk
  FROM (SELECT {weekday_sql()} AS dayofweek, {item_sql()} AS item, count(*) AS views
        FROM click_log WHERE action = 'view' AND url IS NOT NULL GROUP BY 1, 2)
  WHERE dayofweek IS NOT NULL)
WHERE rnk <= 3
"""
