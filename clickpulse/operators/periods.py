"""The six daily reports over any span of days, as functions for SQL.

Clicks are counted once per day and key and kept as a table.  The functions add
up the days asked for, so a call reads a few months of counts, not the clicks:

    SELECT * FROM active_users(DATE '2026-05-01', DATE '2026-05-31') ORDER BY count DESC
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, cart_counts, parse_day
from clickpulse.functions.sql import day_sql, item_sql

KINDS = ["location", "userid", "url"]

_ITEM = "substring_index(key, '?', -1)"
_CART = ", ".join(f"sum({a}_count) AS {a}_count" for a in CART_ACTIONS)
_CART_TYPES = ", ".join(f"{a}_count BIGINT" for a in CART_ACTIONS)
_ALL_FOUR = f"HAVING least({', '.join(f'sum({a}_count)' for a in CART_ACTIONS)}) > 0"

# Of each report: its columns, what it selects from the daily counts of which kind, and how it groups them.
REPORTS = {
    "location_traffic": ("location STRING, traffic_count BIGINT", "key, sum(events)", "location", "key IS NOT NULL", "GROUP BY key"),
    "active_users": ("userid STRING, count BIGINT", "key, sum(events)", "userid", "true", "GROUP BY key"),
    "item_visits": ("product STRING, count BIGINT", f"{_ITEM}, sum(events)", "url", "contains(key, 'view')", "GROUP BY key"),
    "weekday_traffic": ("dayofweek STRING, count BIGINT", "date_format(day, 'EEEE'), sum(events)", "location", "true", "GROUP BY date_format(day, 'EEEE')"),
    "item_cart_analysis": (f"item STRING, {_CART_TYPES}", f"{_ITEM}, {_CART}", "url", "key IS NOT NULL", f"GROUP BY {_ITEM} {_ALL_FOUR}"),
    "user_cart_analysis": (f"userid STRING, {_CART_TYPES}", f"key, {_CART}", "userid", "key IS NOT NULL", f"GROUP BY key {_ALL_FOUR}"),
}


def daily_counts(events: DataFrame) -> DataFrame:
    """Events and cart actions per day and location, shopper and url; undated events are left out.

    Returns kind, month, day, key, events and the four counts.
    """
    dated = events.select(parse_day("logdate").alias("day"), "action", *KINDS).where("day IS NOT NULL")
    counted = dated.groupingSets([["day", k] for k in KINDS], "day", *KINDS).agg(
        F.grouping_id().alias("set"), F.count("*").alias("events"), *cart_counts()
    )
    # The grouping id has a bit, the last column's lowest, for each column left out.
    kind = F.when(F.col("set") == 0b011, KINDS[0]).when(F.col("set") == 0b101, KINDS[1]).otherwise(KINDS[2])
    return counted.select(
        kind.alias("kind"),
        F.trunc("day", "month").alias("month"),
        "day",
        F.coalesce(*KINDS).alias("key"),
        "events",
        *[f"{a}_count" for a in CART_ACTIONS],
    )


def register_reports(events: DataFrame, path: str, prefix: str = "") -> list[str]:
    """Stores the daily counts under ``path`` and makes the six reports callable from SQL.

    Each function ``<prefix><report>(first_day, last_day)`` returns the report's
    own columns over the events dated within the span, both days included.
    Returns the names of the functions, which last as long as the session.
    """
    spark = events.sparkSession
    daily_counts(events).hint("rebalance", "kind", "month").write.mode("overwrite").partitionBy("kind", "month").parquet(path)
    view = f"{prefix}daily_counts"
    schema = f"day DATE, key STRING, events BIGINT, {_CART_TYPES}, kind STRING, month DATE"
    spark.read.schema(schema).parquet(path).createOrReplaceTempView(view)
    for name, (columns, selected, kind, where, grouped) in REPORTS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}(first_day DATE, last_day DATE) RETURNS TABLE ({columns}) "
            f"RETURN SELECT {selected} FROM {view} WHERE kind = '{kind}' AND {where} "
            f"AND month BETWEEN trunc(first_day, 'month') AND last_day AND day BETWEEN first_day AND last_day {grouped}"
        )
    return [f"{prefix}{name}" for name in REPORTS]


def monthly_reports(spark: SparkSession, prefix: str = "") -> DataFrame:
    """The answers of all six functions for every month with events, one row per count.

    Returns month, report, name (the report row's first column), measure and value.
    """
    calls = []
    for report, (columns, *_) in REPORTS.items():
        first, *measures = [c.split()[0] for c in columns.split(", ")]
        pairs = ", ".join(f"'{m}', r.{m}" for m in measures)
        calls.append(
            f"SELECT m.month, '{report}' AS report, r.{first} AS name, stack({len(measures)}, {pairs}) AS (measure, value) "
            f"FROM months m, LATERAL {prefix}{report}(m.month, last_day(m.month)) r"
        )
    return spark.sql(f"WITH months AS (SELECT DISTINCT month FROM {prefix}daily_counts) " + " UNION ALL ".join(calls))


def _month_sql(report: str, name: str, measures: dict[str, str], where: str, group: str, having: str = "") -> str:
    listed = ", ".join(f"{{'m': '{m}', 'v': {v}}}" for m, v in measures.items())
    return (
        f"SELECT month, '{report}' AS report, name, c.m, c.v FROM (SELECT month, {name} AS name, unnest([{listed}]) AS c "
        f"FROM e WHERE {where} GROUP BY month, {group} {having})"
    )


_COUNTS = {f"{a}_count": f"count(*) FILTER (WHERE action = '{a}')" for a in CART_ACTIONS}
_EACH = f"HAVING least({', '.join(_COUNTS.values())}) > 0"
SQL_PERIOD_REPORTS_SQL = (
    f"WITH e AS (SELECT *, CAST(date_trunc('month', {day_sql()}) AS DATE) AS month, {item_sql()} AS item "
    f"FROM click_log WHERE {day_sql()} IS NOT NULL) "
    + " UNION ALL ".join(
        [
            _month_sql("location_traffic", "location", {"traffic_count": "count(*)"}, "location IS NOT NULL", "location"),
            _month_sql("active_users", "userid", {"count": "count(*)"}, "true", "userid"),
            _month_sql("item_visits", "any_value(item)", {"count": "count(*)"}, "contains(url, 'view')", "url"),
            _month_sql("weekday_traffic", f"dayname({day_sql()})", {"count": "count(*)"}, "true", f"dayname({day_sql()})"),
            _month_sql("item_cart_analysis", "item", _COUNTS, "url IS NOT NULL", "item", _EACH),
            _month_sql("user_cart_analysis", "userid", _COUNTS, "userid IS NOT NULL", "userid", _EACH),
        ]
    )
)
