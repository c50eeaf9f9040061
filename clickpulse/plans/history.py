"""The six daily reports of every landing day, rebuilt from the archived lines.

Each day's lines are a load of their own.  One pass over all lines counts what
the six reports need, for all days at once, and the result is kept as a history
in partitions by landing day, so that any days can be rebuilt without the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, all_cart_actions_present, cart_counts, item_of, weekday_of
from clickpulse.plans.archive import landing_day
from clickpulse.sources.landing import loadable_events

HISTORY_SCHEMA = "report string, name string, measure string, value bigint, landing_day date"
KEYS = ["location", "userid", "url", "weekday", "item"]


def report_history(lines: DataFrame) -> DataFrame:
    """All rows of the six reports of each landing day, one for each count.

    Returns report, name (the row's first column), measure (the count's name),
    value and landing_day.  The reports are those of
    :mod:`clickpulse.operators.reports` over the day's loadable lines.
    """
    events = loadable_events(lines, keep=("batch",)).select(
        landing_day("batch").alias("landing_day"),
        "location",
        "userid",
        "url",
        weekday_of("logdate").alias("weekday"),
        item_of("url").alias("item"),
        "action",
    )
    counted = events.groupingSets([["landing_day", k] for k in KEYS], "landing_day", *KEYS).agg(
        F.grouping_id().alias("set"), F.count("*").alias("events"), *cart_counts()
    )

    def rows(report: str, name: str | Column, measures: dict[str, str], when: Column) -> Column:
        """The report's rows from one grouped row, or none."""
        name = F.col(name) if isinstance(name, str) else name
        made = [
            F.struct(F.lit(report).alias("report"), name.alias("name"), F.lit(m).alias("measure"), F.col(c).alias("value"))
            for m, c in measures.items()
        ]
        return F.when(when, F.array(*made))

    def grouped_by(key: str) -> Column:
        """The grouping id has a bit, the last column's lowest, for each column left out."""
        return F.col("set") == (1 << len(KEYS)) - 1 - (1 << (len(KEYS) - 1 - KEYS.index(key)))

    carts = {f"{a}_count": f"{a}_count" for a in CART_ACTIONS}
    made = [
        rows("location_traffic", "location", {"traffic_count": "events"}, grouped_by("location") & F.col("location").isNotNull()),
        rows("active_users", "userid", {"count": "events"}, grouped_by("userid")),
        rows("item_visits", item_of("url"), {"count": "events"}, grouped_by("url") & F.col("url").contains("view")),
        rows("weekday_traffic", "weekday", {"count": "events"}, grouped_by("weekday")),
        rows("item_cart_analysis", "item", carts, grouped_by("item") & F.col("item").isNotNull() & all_cart_actions_present()),
        rows("user_cart_analysis", "userid", carts, grouped_by("userid") & F.col("userid").isNotNull() & all_cart_actions_present()),
    ]
    every = F.flatten(F.array_compact(F.array(*made)))
    return counted.select("landing_day", F.explode(every).alias("row")).select("row.*", "landing_day")


def backfill_report_history(lines: DataFrame, path: str) -> DataFrame:
    """Rebuilds the history of the days that ``lines`` belong to; other days stay as they are.

    ``lines`` must hold all lines of their days.  Returns the whole history:
    landing_day, report, name, measure and value.
    """
    (
        report_history(lines)
        .hint("rebalance", "landing_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_day")
        .parquet(path)
    )
    history = lines.sparkSession.read.schema(HISTORY_SCHEMA).parquet(path)
    return history.select("landing_day", "report", "name", "measure", "value")
