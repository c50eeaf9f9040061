"""Landed lines as a stream: the fact-table load and live counts.

Every sink is idempotent per micro-batch (epoch): a replayed epoch
rewrites exactly the output it wrote before, so the checkpoint's
exactly-once bookkeeping carries through to the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, EVENT_COLUMNS, all_cart_actions_present, cart_counts, item_of
from clickpulse.functions.landing import event_columns, field, with_parsed
from clickpulse.sources.landing import LANDING_SCHEMA
from clickpulse.sources.tables import ensure_checkpoint_dir

INGESTED_SCHEMA = (
    "line_id bigint, batch string, userid string, sessionid string, action string, url string, "
    "logtime string, payment_method string, logdate string, location string, ingest_epoch bigint"
)
QUARANTINE_SCHEMA = "line_id bigint, batch string, reason string, line string, ingest_epoch bigint"


def landing_stream(
    spark: SparkSession, source: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed lines ``(line_id, batch, line)`` from Parquet files under ``source``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Runs a stream over everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Most files that a small micro-batch writes into one partition folder, and rows that a file
# holds, about, once there are more than these files can take.
FILES_PER_PARTITION = 8
ROWS_PER_FILE = 200_000


def _overwrite_partitions(
    df: DataFrame, path: str, partition_by: list[str], files: int = FILES_PER_PARTITION
) -> None:
    """Replaces the partitions that ``df`` has rows for, with at most ``files`` files each.

    More than ``files`` times ``ROWS_PER_FILE`` rows get more files.  Rows are
    dealt into equal ranges by partition and a hash of their other columns, so
    no task writes into every partition and a busy one is shared by as many
    tasks as it needs.
    """
    others = [c for c in df.columns if c not in partition_by]
    tasks = max(files, -(-df.count() // ROWS_PER_FILE))
    (
        df.repartitionByRange(tasks, *partition_by, F.xxhash64(*others))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def parsed_batch(lines: DataFrame, keep: list[str]) -> DataFrame:
    """A micro-batch parsed for several readers: ``keep``, reason, line and the event columns.

    Only unloadable lines keep their text.  A large micro-batch is dealt into
    pieces of about ``ROWS_PER_FILE`` lines, so that none is too large to hold.
    """
    pieces = -(-lines.count() // ROWS_PER_FILE)
    if pieces > lines.rdd.getNumPartitions():
        lines = lines.repartition(pieces)
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return with_parsed(lines).select(*keep, "reason", text, *event_columns())


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def ingest_landing(
    spark: SparkSession, lines: DataFrame, checkpoint: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Loads a stream of landed lines into the location-partitioned fact table.

    Each micro-batch is parsed once; loadable lines are appended to the
    fact table (partitioned by location and the micro-batch number) and
    unloadable ones to the quarantine, by replacing only that
    micro-batch's partitions, so a replayed micro-batch never doubles a
    line.  Returns the fact table: line_id, batch and the eight columns.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        parsed = parsed_batch(batch, ["line_id", "batch"]).withColumn("ingest_epoch", F.lit(epoch_id).cast("bigint")).persist()
        try:
            rows = parsed.where(F.col("reason").isNull()).select(
                "line_id", "batch", *EVENT_COLUMNS, "ingest_epoch"
            )
            _overwrite_partitions(rows, table_path, ["location", "ingest_epoch"])
            bad = parsed.where(F.col("reason").isNotNull()).select(
                "line_id", "batch", "reason", "line", "ingest_epoch"
            )
            _overwrite_partitions(bad, quarantine_path, ["ingest_epoch"])
        finally:
            parsed.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(write_epoch), checkpoint)
    return _read_or_empty(spark, table_path, INGESTED_SCHEMA).select("line_id", "batch", *EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The unloadable lines a streaming ingest set aside, with their reasons."""
    return _read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).select("line_id", "batch", "reason", "line")


def _loadable_fields(lines: DataFrame) -> DataFrame:
    return with_parsed(lines).where(F.col("reason").isNull())


# Hash buckets of a live-count result; a micro-batch rewrites only the
# buckets its changed keys fall in.
RESULT_BUCKETS = 64


def _upserted_counts(
    spark: SparkSession, counts: DataFrame, keys: list[str], checkpoint: str, result_path: str, schema: str
) -> DataFrame:
    """Runs a streaming aggregate in update mode, upserting changed keys.

    Each micro-batch carries the new totals of the keys it changed.  The
    stored rows of the touched hash buckets are read, rows with those keys
    (null matching null) are replaced, and only those buckets' partitions
    are rewritten; a replayed micro-batch writes the same rows again.
    """
    ensure_checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(RESULT_BUCKETS)).cast("int")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        updates = batch.withColumn("_bucket", bucket).persist()
        try:
            # At most RESULT_BUCKETS small integers.
            touched = [r[0] for r in updates.select("_bucket").distinct().collect()]
            if not touched:
                return
            stored = _read_or_empty(spark, result_path, schema + ", _bucket int").where(
                F.col("_bucket").isin(touched)
            )
            changed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
            same_key = [stored[k].eqNullSafe(changed[f"_u_{k}"]) for k in keys]
            kept = stored.join(changed, same_key, "left_anti")
            merged = kept.unionByName(updates).checkpoint(eager=True)
            _overwrite_partitions(merged, result_path, ["_bucket"], files=1)
        finally:
            updates.unpersist()

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(write_epoch), checkpoint)
    return _read_or_empty(spark, result_path, schema + ", _bucket int").drop("_bucket")


def location_traffic_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, result_path: str) -> DataFrame:
    """Loadable lines per non-null location, kept current as lines stream in."""
    counts = (
        _loadable_fields(lines)
        .select(field("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("traffic_count"))
    )
    return _upserted_counts(
        spark, counts, ["location"], checkpoint, result_path, "location string, traffic_count bigint"
    )


def active_users_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, result_path: str) -> DataFrame:
    """Loadable lines per shopper (null shopper as one row), kept current."""
    counts = _loadable_fields(lines).select(field("userid")).groupBy("userid").agg(F.count(F.lit(1)).alias("count"))
    return _upserted_counts(spark, counts, ["userid"], checkpoint, result_path, "userid string, count bigint")


def item_cart_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, result_path: str) -> DataFrame:
    """The item cart report over streamed lines: items with all four cart actions."""
    counts = (
        _loadable_fields(lines)
        .select(item_of(field("url")).alias("item"), field("action"))
        .where(F.col("item").isNotNull() & F.col("action").isin(CART_ACTIONS))
        .groupBy("item")
        .agg(*cart_counts())
    )
    schema = "item string, " + ", ".join(f"{a}_count bigint" for a in CART_ACTIONS)
    return _upserted_counts(spark, counts, ["item"], checkpoint, result_path, schema).where(
        all_cart_actions_present()
    )


DEDUP_SCHEMA = "line_id bigint, line string, batch string"


def dedup_lines_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, result_path: str) -> DataFrame:
    """Drops re-landed copies of a line within its batch, keeping the smallest line_id.

    The result is partitioned by batch label.  Each micro-batch merges its
    lines with the stored lines of the labels it touches only - the
    de-duplication state is bounded by batch - and replaces those labels'
    partitions.  Identical text in different batches is kept once per batch.
    """
    ensure_checkpoint_dir(spark)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.groupBy("batch", "line").agg(F.min("line_id").alias("line_id"))
        labels = fresh.select("batch").distinct()
        stored = _read_or_empty(spark, result_path, DEDUP_SCHEMA).join(labels, "batch", "left_semi")
        merged = (
            stored.select("batch", "line", "line_id")
            .unionByName(fresh)
            .groupBy("batch", "line")
            .agg(F.min("line_id").alias("line_id"))
            .checkpoint(eager=True)
        )
        _overwrite_partitions(merged.select("line_id", "line", "batch"), result_path, ["batch"])

    run_until_caught_up(lines.writeStream.foreachBatch(write_epoch), checkpoint)
    return _read_or_empty(spark, result_path, DEDUP_SCHEMA).select("line_id", "batch", "line")
