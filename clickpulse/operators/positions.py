"""Reports in order, with every row's position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.sql import item_sql, weekday_sql
from clickpulse.operators import reports
from clickpulse.sources.tables import ensure_checkpoint_dir

# Rows of one partition have ids that differ only in these low bits.
ROW_BITS = 33


def ranked(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each report 1, 2, 3 ... by count, largest first, then name, null last.

    Needs report, name and count.  The rows are sorted in ranges, one for each
    task, and a row's position is its place in its range plus the rows of the
    ranges before; only one row per range and report is summed in one place.
    The result keeps the order: its partitions hold the positions in turn.
    """
    order = [F.col("report"), F.desc("count"), F.asc_nulls_last("name")]
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (
        rows.select("report", "name", "count")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("range", F.shiftright("row", ROW_BITS))
    )
    before = Window.partitionBy("report").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("report", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    starts = starts.select("report", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # As many rows as there are ranges, and one more for each report.
    return placed.join(F.broadcast(starts), ["report", "range"]).select(
        "report", (F.col("row") + F.col("shift")).alias("position"), "name", "count"
    )


def ranked_reports(events: DataFrame, publish: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Ranks the shopper, item visit and weekday reports and publishes each as a table in order.

    ``publish(rows, report)`` replaces a report's table and reads it back.
    """
    built = {
        "active_users": reports.active_users(events),
        "item_visits": reports.item_visits(events),
        "weekday_traffic": reports.weekday_traffic(events),
    }
    every = None
    for report, rows in built.items():
        named = rows.toDF("name", "count").select(F.lit(report).alias("report"), "name", "count")
        every = named if every is None else every.union(named)
    numbered = ranked(every)
    out = None
    for report in built:
        table = publish(numbered.where(F.col("report") == report).select("position", "name", "count"), report)
        named = table.select(F.lit(report).alias("report"), "position", "name", "count")
        out = named if out is None else out.union(named)
    return out


RANKED_REPORTS_SQL = f"""
WITH every AS (
  SELECT 'active_users' AS report, userid AS name, count(*) AS n FROM click_log GROUP BY userid
  UNION ALL
  SELECT 'item_visits', {item_sql()}, count(*) FROM click_log WHERE contains(url, 'view') GROUP BY url
  UNION ALL
  SELECT 'weekday_traffic', {weekday_sql()}, count(*) FROM click_log GROUP BY 2)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, name ASC NULLS LAST), name, n FROM every
"""
