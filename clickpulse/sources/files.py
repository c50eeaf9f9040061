"""File formats at the edges: JSON-line batches, JSON trees and TSV tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS
from clickpulse.functions.landing import GENERATOR_KEYS, KEY_TO_COLUMN

# A raw event as the generator writes it: eight text fields, keys spelled so.
RAW_EVENT_SCHEMA = ", ".join(f"`{k}` string" for k in GENERATOR_KEYS)

# Most events in one compressed file, which a single task reads.
EVENTS_PER_FILE = 1_000_000


def batch_label(batch_ts: dt.datetime) -> str:
    """Landing label ``dd-MM-yyyy_HH`` of a batch time (UTC)."""
    if batch_ts.tzinfo is not None:
        batch_ts = batch_ts.astimezone(dt.timezone.utc)
    return batch_ts.strftime("%d-%m-%Y_%H")


def write_batch(events: DataFrame, landing_root: str, batch_ts: dt.datetime) -> str:
    """Writes events as one landed batch of JSON lines; returns its folder.

    Keys use the generator's spelling (``userID``, ``sessionId``,
    ``logTime``, ``logDate``); a null column is left out of its object.
    The batch folder is named by the ``dd-MM-yyyy_HH`` label of
    ``batch_ts``; writing the same label again replaces that batch only.
    """
    folder = f"{landing_root.rstrip('/')}/{batch_label(batch_ts)}"
    renamed = events.select(*[F.col(KEY_TO_COLUMN[k]).alias(k) for k in GENERATOR_KEYS])
    renamed.write.mode("overwrite").option("encoding", "UTF-8").json(folder)
    return folder


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed JSON-line files (generator spelling) as event rows.

    The eight fields are declared, never inferred, and renamed to their
    column names; files are found recursively under ``path``.
    """
    raw = (
        spark.read.schema(RAW_EVENT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )
    return raw.select(*[F.col(k).alias(KEY_TO_COLUMN[k]) for k in GENERATOR_KEYS]).select(
        *EVENT_COLUMNS
    )


def write_partitioned_json(events: DataFrame, root: str) -> None:
    """Writes events as JSON files in one ``location=...`` folder per location.

    The files are compressed, which a reader can only undo from their start, so
    each holds at most ``EVENTS_PER_FILE`` events.
    """
    (
        events.hint("rebalance", "location")
        .write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", EVENTS_PER_FILE)
        .partitionBy("location")
        .json(root)
    )


def read_partitioned_json(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Reads a ``location=...`` tree of JSON event files back, inferring nothing numeric.

    Without ``schema`` the data columns are inferred with every primitive
    read as text, and the partition value is kept as text (partition-type
    inference is turned off while the tree is resolved), so ``007`` stays
    ``007``.  Columns missing from every file come back as null text.  With
    ``schema`` (which must include ``location``) nothing is inferred.
    """
    if schema is not None:
        return spark.read.schema(schema).json(root)
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.read.option("primitivesAsString", "true").json(root)
    finally:
        spark.conf.set(key, before)
    cols = [
        F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c)
        for c in EVENT_COLUMNS
    ]
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Replaces ``path`` with headerless, unquoted ``key<TAB>value`` lines."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws("\t", *cols).alias("value")).write.mode("overwrite").text(path)


def register_tsv(spark: SparkSession, table: str, path: str, schema: str) -> DataFrame:
    """Declares an external tab-separated table over ``path`` if absent.

    The CSV reader returns an empty field as null.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING csv "
        f"OPTIONS (sep '\\t', quote '\\u0000', escape '\\u0000', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') LOCATION '{path}'"
    )
    return spark.table(table)
