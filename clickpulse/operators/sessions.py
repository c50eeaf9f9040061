"""Sessions: a shopper's clicks split wherever they pause longer than a gap.

Sorting all of one shopper's clicks in a single task would not survive a
shopper who owns a third of the data, so no job here orders raw clicks.
Time is cut into slices no wider than the gap.  Two clicks of one slice
are never more than a gap apart, so a session never breaks inside a
slice, and clicks only need a partial aggregate per (shopper, slice):
first click, last click, count.  A window over each shopper's *slices*,
which are bounded by the calendar rather than by clicks, then opens a new
session wherever a slice starts more than a gap after the previous one
ended, and numbers the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pattern of logtime read as UTC (a "Z" is appended); the hour is as
# written (12-hour clock, no AM/PM).
LOGTIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSX"


def click_times(events: DataFrame) -> DataFrame:
    """(userid, t) for clicks with a shopper and a readable logtime; t in microseconds.

    Log times are read as UTC whatever the session time zone, so a
    daylight-saving change never stretches or shrinks a gap.
    """
    ts = F.try_to_timestamp(F.concat(F.col("logtime"), F.lit("Z")), F.lit(LOGTIME_PATTERN))
    return (
        events.where(F.col("userid").isNotNull())
        .select("userid", F.unix_micros(ts).alias("t"))
        .where(F.col("t").isNotNull())
    )


def session_slices(clicks: DataFrame, gap_seconds: int = 1800, slice_seconds: int | None = None) -> DataFrame:
    """Per (userid, slice) of (userid, t) clicks: first_t, last_t, n and its ``session``.

    ``session`` numbers a shopper's sessions 1, 2, ... in time order.  A new
    session starts at a shopper's first click and at every click more than
    ``gap_seconds`` after the previous one.  ``slice_seconds`` defaults to
    the gap and may not exceed it.
    """
    width = slice_seconds or gap_seconds
    if width > gap_seconds:
        raise ValueError("slices must not be wider than the gap")
    gap = gap_seconds * 1_000_000
    slices = (
        clicks.groupBy("userid", F.floor(F.col("t") / (width * 1_000_000)).alias("slice"))
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
    )
    by_slice = Window.partitionBy("userid").orderBy("slice")
    opens = F.coalesce(((F.col("first_t") - F.lag("last_t").over(by_slice)) > gap).cast("int"), F.lit(1))
    return slices.withColumn("_open", opens).withColumn(
        "session",
        F.sum("_open").over(by_slice.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"),
    ).drop("_open")


def session_gap_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per shopper: sessions, clicks, and mean, longest and mean-click session sizes.

    Columns: userid, sessions, events, avg_session_seconds,
    max_session_seconds, avg_events_per_session.  A session's length runs
    from its first to its last click.
    """
    per_session = (
        session_slices(click_times(events), gap_seconds)
        .groupBy("userid", "session")
        .agg(F.min("first_t").alias("start"), F.max("last_t").alias("end"), F.sum("n").alias("n"))
        .withColumn("seconds", (F.col("end") - F.col("start")) / 1_000_000)
    )
    return per_session.groupBy("userid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").alias("events"),
        F.avg("seconds").alias("avg_session_seconds"),
        F.max("seconds").cast("bigint").alias("max_session_seconds"),
        F.avg("n").alias("avg_events_per_session"),
    )


SESSION_GAP_SESSIONS_SQL = """
WITH clicks AS (
  SELECT userid, epoch_us(TRY_STRPTIME(logtime, '%Y-%m-%d %H:%M:%S.%g')) AS t
  FROM click_log WHERE userid IS NOT NULL),
marked AS (
  SELECT userid, t, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM clicks WHERE t IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY t)),
numbered AS (
  SELECT userid, t, sum(brk) OVER (PARTITION BY userid ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM marked),
per_session AS (
  SELECT userid, session, (max(t) - min(t)) / 1e6 AS seconds, count(*) AS n
  FROM numbered GROUP BY 1, 2)
SELECT userid, count(*) AS sessions, sum(n)::BIGINT AS events, avg(seconds) AS avg_session_seconds,
       CAST(floor(max(seconds)) AS BIGINT) AS max_session_seconds, avg(n) AS avg_events_per_session
FROM per_session GROUP BY 1
"""
