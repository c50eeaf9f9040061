"""Location reports by landing day, corrected when files arrive late.

A day's report is published the next morning from the lines that have arrived.
Files that come later change it, so their days, and no others, are counted
again and replaced in place.  Each row keeps the count first published beside
the present one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.archive import landing_day
from clickpulse.sources.landing import spread, tolerant_field_scan

# Report time on the day after landing, after midnight UTC.
RUN_TIME = dt.timedelta(hours=2)
# Neighbouring line ids that are looked up together.
CELL = 1024

REPORT_SCHEMA = "location string, first_count bigint, final_count bigint, landing_day date"


def arrivals(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Adds ``arrived_at`` to lines: when the first delivery that holds them came.

    Needs batch and line_id of lines, and batch, first_line_id, last_line_id
    and arrived_at of deliveries, which may overlap.  Lines that were never
    delivered are left out.

    Line ids are cut into cells of equal width, and each cell lists the
    deliveries that reach into it, the earliest first.  So a line meets one row,
    and no batch is too large for one task.
    """
    held = (
        deliveries.groupBy("batch", "first_line_id", "last_line_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .where("first_line_id <= last_line_id")
        .withColumn("cell", F.explode(F.expr(f"sequence(floor(first_line_id / {CELL}), floor(last_line_id / {CELL}))")))
        .groupBy("batch", "cell")
        .agg(F.array_sort(F.collect_list(F.struct("arrived_at", "first_line_id", "last_line_id"))).alias("held"))
    )
    first = "get(filter(held, d -> line_id BETWEEN d.first_line_id AND d.last_line_id), 0).arrived_at"
    return (
        lines.withColumn("cell", F.expr(f"floor(line_id / {CELL})"))
        .join(held, ["batch", "cell"])
        .withColumn("arrived_at", F.expr(first))
        .where("arrived_at IS NOT NULL")
        .drop("cell", "held")
    )


class LocationReports:
    """The published reports: a table in a folder, partitioned by landing day."""

    def __init__(self, spark: SparkSession, path: str, run_time: dt.timedelta = RUN_TIME):
        self.spark = spark
        self.path = path
        self.run_time = run_time

    def _published_at(self, batch: str = "batch"):
        """When the report of a batch's landing day is first published, in UTC."""
        next_day = F.unix_date(landing_day(batch)) + 1
        return F.timestamp_seconds(next_day * 86_400 + int(self.run_time.total_seconds()))

    def _write(self, lines: DataFrame, deliveries: DataFrame) -> None:
        """Counts the days that ``lines`` belong to and replaces them."""
        places = tolerant_field_scan(spread(lines), "location").withColumnRenamed("value", "location")
        timed = arrivals(lines.select("batch", "line_id"), deliveries)
        in_time = F.col("arrived_at") <= self._published_at()
        (
            timed.join(places, "line_id")
            .groupBy(landing_day("batch").alias("landing_day"), "location")
            .agg(F.count_if(in_time).alias("first_count"), F.count("*").alias("final_count"))
            .select("location", "first_count", "final_count", "landing_day")
            .repartition("landing_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landing_day")
            .parquet(self.path)
        )

    def publish(self, lines: DataFrame, deliveries: DataFrame) -> None:
        """Publishes each day's report from the lines that had arrived by its report time."""
        self._write(lines, deliveries.where(F.col("arrived_at") <= self._published_at()))

    def correct(self, lines: DataFrame, deliveries: DataFrame, since: dt.datetime | None = None) -> list[dt.date]:
        """Counts the days again for which files came after their report, and returns these days.

        ``lines`` and ``deliveries`` are all there are by now.  With ``since``,
        only days with late files that came after that time are corrected.
        """
        late = deliveries.where(F.col("arrived_at") > self._published_at())
        if since is not None:
            late = late.where(F.col("arrived_at") > F.lit(since))
        # One value per calendar day.
        days = [r[0] for r in late.select(landing_day("batch")).distinct().dropna().collect()]
        if days:
            touched = landing_day("batch").isin(days)
            self._write(lines.where(touched), deliveries.where(touched))
        return sorted(days)

    def read(self) -> DataFrame:
        """All reports: landing_day, location, first_count and final_count."""
        rows = self.spark.read.schema(REPORT_SCHEMA).parquet(self.path)
        return rows.select("landing_day", "location", "first_count", "final_count")


CORRECT_LATE_REPORTS_SQL = """
WITH arrived AS (
  SELECT l.line_id, any_value(l.batch) AS batch, any_value(l.line) AS line, min(f.arrived_at) AS arrived_at
  FROM landing_lines l JOIN landing_files f
    ON f.batch = l.batch AND l.line_id BETWEEN f.first_line_id AND f.last_line_id
  GROUP BY l.line_id),
placed AS (
  SELECT CAST(strptime(left(batch, 10), '%d-%m-%Y') AS DATE) AS landing_day, arrived_at,
         json_extract_string(line, '$.location') AS location
  FROM arrived
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.location') = 'VARCHAR' END)
SELECT landing_day, location,
       count(*) FILTER (WHERE arrived_at <= CAST(landing_day AS TIMESTAMP) + INTERVAL 26 HOUR) AS first_count,
       count(*) AS final_count
FROM placed GROUP BY ALL
"""
