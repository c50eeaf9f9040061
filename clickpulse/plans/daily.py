"""The whole daily job, step by step, resumable after a failure or a stop.

The job runs eleven steps in order - generate a batch, archive it, count
raw locations, load, five reports, chart data, publish the charts - and
writes its own run log in the same layout as the job history: a header
``[+] step N/11 <title>`` per step, then a status line whose last word
marks success, or an ``Error:`` line.  Every step keeps its output in the
run's workspace folder, so a later run of the same runner reads the log,
finds the step to resume from (see :mod:`clickpulse.plans.runlog`) and
continues there with the outputs of the earlier steps.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import rankings
from clickpulse.plans import archive as archive_plan
from clickpulse.plans import generator, runlog
from clickpulse.plans.pipeline import REPORTS
from clickpulse.sources import files, landing
from clickpulse.sources.tables import publish

# Titles of the eleven steps, in run order.
STEP_TITLES = {
    1: "generate events",
    2: "copy batch to archive",
    3: "location traffic job",
    4: "load click table",
    5: "active users report",
    6: "item visits report",
    7: "weekday traffic report",
    8: "item cart report",
    9: "user cart report",
    10: "build charts",
    11: "open chart page",
}

LOG_SCHEMA = "runner string, run_id bigint, line_no int, logged_at timestamp, text string"

# The report behind each chart, with its label and value columns.
CHARTS = {
    "active_users": ("userid", "count"),
    "weekday_traffic": ("dayofweek", "count"),
    "item_visits": ("product", "count"),
    "location_traffic": ("location", "traffic_count"),
    "item_cart_analysis": ("item", "total"),
    "user_cart_analysis": ("userid", "total"),
}


@dataclass
class DailyRun:
    """One runner's daily job over a persistent workspace folder."""

    spark: SparkSession
    workspace: str
    runner: str
    word_lists: DataFrame
    landed: DataFrame
    as_of: dt.date
    seed: int
    events_per_batch: int
    database: str
    _line_no: int = field(default=0, init=False)
    _run_id: int = field(default=0, init=False)

    # --- locations inside the workspace ---------------------------------

    def _path(self, name: str) -> str:
        return f"{self.workspace.rstrip('/')}/{name}"

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"

    @property
    def log_path(self) -> str:
        return self._path("run_log")

    def run_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def _log(self, *texts: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for text in texts:
            rows.append((self.runner, self._run_id, self._line_no, now, text))
            self._line_no += 1
        self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    # --- the steps --------------------------------------------------------

    def _batch_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time(), dt.timezone.utc)

    def _all_lines(self) -> DataFrame:
        label = files.batch_label(self._batch_ts())
        batch = self.spark.read.text(self._path(f"landing/{label}")).select(
            F.lit(label).alias("batch"), F.col("value").alias("line")
        )
        offset = self.landed.agg(F.coalesce(F.max("line_id"), F.lit(0))).first()[0] + 1
        numbered = batch.select(
            (F.monotonically_increasing_id() + F.lit(offset)).alias("line_id"), "batch", "line"
        )
        return self.landed.select("line_id", "batch", "line").unionByName(numbered)

    def _report(self, name: str) -> None:
        build, _ = REPORTS[name]
        fact = self.spark.table(self._table("clickstream"))
        publish(build(fact), self._table(name), self._path(f"reports/{name}"))

    def _step(self, n: int) -> str:
        spark = self.spark
        if n == 1:
            vocab = generator.vocabularies(self.word_lists)
            events = generator.generate_events(spark, self.events_per_batch, self.seed, self.as_of, vocab)
            files.write_batch(events, self._path("landing"), self._batch_ts())
            return "[+] Completed!"
        if n == 2:
            store = archive_plan.open_archive(spark, self.database + "_archive", self._path("archive"))
            archive_plan.archive_batches(self._all_lines(), store)
            return "[+] Completed!"
        if n == 3:
            counts = (
                landing.tolerant_field_scan(self._all_lines(), "location")
                .groupBy(F.col("value").alias("location"))
                .agg(F.count(F.lit(1)).alias("traffic_count"))
            )
            files.write_tsv(counts, self._path("locationwisetraffic"))
            files.register_tsv(
                spark, self._table("locationwisetraffic"), self._path("locationwisetraffic"),
                "location string, traffic_count bigint",
            )
            return "[+] Completed!"
        if n == 4:
            start = time.perf_counter()
            landing.load_click_table(
                self._all_lines(),
                self._table("clickstream"),
                self._path("clickstream"),
                self._table("quarantine"),
                self._path("quarantine"),
            )
            return f"Time taken: {time.perf_counter() - start:.3f} seconds"
        if n in (5, 6):
            start = time.perf_counter()
            self._report("active_users" if n == 5 else "item_visits")
            return f"Time taken: {time.perf_counter() - start:.3f} seconds"
        if n in (7, 8, 9):
            self._report({7: "weekday_traffic", 8: "item_cart_analysis", 9: "user_cart_analysis"}[n])
            return "[+] Completed!"
        if n == 10:
            # The location chart reads the loaded table, as the other charts do.
            self._report("location_traffic")
            publish(self.chart_data(), self._table("chart_data"), self._path("chart_data"))
            return "[+] Completed!"
        spark.table(self._table("chart_data")).write.mode("overwrite").json(self._path("chart_page"))
        return "[+] Opening Chart WebPage"

    def chart_data(self, k: int = 5) -> DataFrame:
        """Top-k rows of each report, as (report, rank, label, value)."""
        parts = []
        for name, (label, value) in CHARTS.items():
            report = self.spark.table(self._table(name))
            if value == "total":
                report = rankings.with_cart_total(report)
            top = rankings.top_k_per_group(
                report.withColumn("_report", F.lit(name)),
                ["_report"],
                [F.desc(value), F.asc_nulls_last(label)],
                k,
            )
            parts.append(
                top.select(
                    F.lit(name).alias("report"),
                    F.col("rank").cast("int"),
                    F.col(label).cast("string").alias("label"),
                    F.col(value).cast("bigint").alias("value"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # --- running ----------------------------------------------------------

    def resume_step(self) -> int:
        """The step this runner starts from, read from its own run log."""
        found = runlog.resume_failed_run(self.run_log()).where(F.col("runner") == self.runner).first()
        return 1 if found is None else int(found.resume_step)

    def run(self, last_step: int = 11) -> DataFrame:
        """Runs from the resume step through ``last_step``; returns this run's steps.

        A failing step logs an ``Error:`` line and re-raises, so the run
        stops there and the next run resumes at that step.
        """
        log = self.run_log()
        self._run_id = int(log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1
        self._line_no = 0
        for n in range(self.resume_step(), last_step + 1):
            self._log(f"[+] step {n}/11 {STEP_TITLES[n]}")
            try:
                status = self._step(n)
            except Exception as err:
                self._log("Error: " + (str(err).splitlines() or [type(err).__name__])[0])
                raise
            self._log(status)
        this_run = self.run_log().where(F.col("run_id") == self._run_id)
        return runlog.run_step_durations(this_run)
