"""Landed text files as a stream: each file is loaded once, from its first delivery.

Files are delivered into folders that say what they are:

    <root>/delivery=<number>/arrived_at=<time>/file_name=<batch>%2F<part>.json/

A file may be late, may come before older ones, and may be delivered again.
A ledger keeps one row per delivery read.  A micro-batch writes its rows first
and its ledger rows last, so rows count only once the ledger names them, and a
micro-batch that was cut short is simply written again.  Of all deliveries of
one file the earliest counts, whichever was read first; the rows of the others
are stored, but never returned.

Lines are parsed and written in one pass, whatever a micro-batch holds: clicks
into one folder, lines that cannot be loaded into another beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS
from clickpulse.functions.landing import event_columns, with_parsed
from clickpulse.plans.archive import landing_day
from clickpulse.streaming.ingest import _read_or_empty, run_until_caught_up

DELIVERY = "delivery bigint, arrived_at timestamp, file_name string"
LEDGER = f"{DELIVERY}, lines bigint, loaded bigint, quarantined bigint, landing_day date, epoch bigint"
CLICKS = f"{DELIVERY}, {', '.join(f'{c} string' for c in EVENT_COLUMNS)}, epoch bigint"
QUARANTINE = f"{DELIVERY}, reason string, line string, epoch bigint"

# Lines end in a line feed only: a carriage return before it belongs to the line.
LINE_END = "\n"


def file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of delivered text files, each with its delivery.

    Returns line and delivery, arrived_at and file_name.
    """
    reader = spark.readStream.schema(f"line string, {DELIVERY}").option("lineSep", LINE_END)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(root)


def _earliest(deliveries: DataFrame) -> DataFrame:
    """The delivery that counts for each file: the earliest, then the smallest number."""
    return deliveries.groupBy("file_name").agg(F.min_by("delivery", F.struct("arrived_at", "delivery")).alias("delivery"))


class FileLoad:
    """A click table filled from delivered files, with its quarantine and its ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/{name}", schema)

    def _write(self, epoch: int, rows: DataFrame, name: str, by: list[str]) -> None:
        (
            rows.withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by, "epoch")
            .parquet(f"{self.root}/{name}")
        )

    def _write_epoch(self, batch: DataFrame, epoch: int) -> None:
        delivery = ["delivery", "arrived_at", "file_name"]
        bad = F.col("reason").isNotNull()
        parsed = with_parsed(batch).select(
            *delivery, "reason", F.when(bad, F.col("line")).alias("line"), *event_columns(), F.when(bad, "quarantine").otherwise("clicks").alias("kind")
        )
        self._write(epoch, parsed, "lines", ["kind"])
        written = self._table("lines", f"{DELIVERY}, kind string, epoch bigint").where(F.col("epoch") == epoch)
        clicks = F.col("kind") == "clicks"
        read = (
            written.groupBy(*delivery)
            .agg(F.count("*").alias("lines"), F.count_if(clicks).alias("loaded"), F.count_if(~clicks).alias("quarantined"))
            .withColumn("landing_day", landing_day("file_name"))
        )
        self._write(epoch, read.coalesce(1), "ledger", ["landing_day"])

    def load(self, lines: DataFrame) -> None:
        """Loads everything that the stream has now and that was not loaded before."""
        run_until_caught_up(lines.writeStream.foreachBatch(self._write_epoch), f"{self.root}/checkpoint")

    def files(self) -> DataFrame:
        """One row per file with lines: file_name, batch, arrived_at, lines, loaded, quarantined."""
        ledger = self._table("ledger", LEDGER)
        return ledger.join(_earliest(ledger), ["file_name", "delivery"], "left_semi").select(
            "file_name", F.substring_index("file_name", "/", 1).alias("batch"), "arrived_at", "lines", "loaded", "quarantined"
        )

    def _counted(self, name: str, schema: str) -> DataFrame:
        return self._table(name, schema).join(_earliest(self._table("ledger", LEDGER)), ["file_name", "delivery"], "left_semi")

    def clicks(self) -> DataFrame:
        """The loaded clicks with the file that each came in; repeated lines each count."""
        return self._counted("lines/kind=clicks", CLICKS).select("file_name", *EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The lines that could not be loaded, with their file and the reason."""
        return self._counted("lines/kind=quarantine", QUARANTINE).select("file_name", "reason", "line")
