"""Loading landed JSON lines into the click fact table.

The landed lines are rows of ``(line_id, batch, line)``: one row per text
line of a landed batch file, as kept by the raw archive.  The load is a
full refresh: it replaces the whole location-partitioned fact table with
every loadable line, and writes the unloadable lines, with their reason,
to a quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS
from clickpulse.functions.landing import GENERATOR_KEYS, event_columns, value_count, with_parsed

LANDING_SCHEMA = "line_id bigint, batch string, line string"


def spread(lines: DataFrame) -> DataFrame:
    """Spreads an input held in fewer partitions than the cluster has cores.

    Parsing JSON is CPU-bound; a few large landed files (or one unsplittable
    row group) would otherwise parse on a handful of cores.  Inputs that
    already span the cluster are left as they are, without a shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def loadable_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The event rows of all loadable lines; repeated lines stay."""
    parsed = with_parsed(spread(lines))
    return parsed.where(F.col("reason").isNull()).select(*keep, *event_columns())


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every unloadable line with its reason: line_id, batch, reason, line."""
    return (
        with_parsed(spread(lines))
        .where(F.col("reason").isNotNull())
        .select("line_id", "batch", "reason", "line")
    )


def _table_writer(df: DataFrame, path: str, buckets: int | None):
    writer = (
        df.hint("rebalance", "location")
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .option("partitionOverwriteMode", "static")
        .partitionBy("location")
    )
    if buckets:
        writer = writer.bucketBy(buckets, "action")
    return writer


def load_click_table(
    lines: DataFrame,
    table: str,
    path: str,
    quarantine_table: str,
    quarantine_path: str,
    buckets: int | None = None,
) -> DataFrame:
    """Full-refresh load of landed lines into the fact table ``table``.

    Writes every loadable line as one row of the eight text columns,
    partitioned by ``location`` (optionally in ``buckets`` buckets on
    ``action`` inside each partition), replacing all earlier content, and
    writes unloadable lines to ``quarantine_table``.  A ``rebalance`` hint
    on location lets adaptive execution split a busy location over several
    tasks instead of one.  Returns the fact table read back by name.
    """
    spark = lines.sparkSession
    # Parsed once and kept for both outputs; a lost block is recomputed.
    parsed = (
        with_parsed(spread(lines))
        .select(
            "line_id",
            "batch",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            *event_columns(),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        events = parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        _table_writer(events, path, buckets).saveAsTable(table)
        (
            parsed.where(F.col("reason").isNotNull())
            .select("line_id", "batch", "reason", "line")
            .write.mode("overwrite")
            .format("parquet")
            .option("path", quarantine_path)
            .saveAsTable(quarantine_table)
        )
    finally:
        parsed.unpersist()
    return spark.table(table).select(*EVENT_COLUMNS)


def quarantine_bad_lines(lines: DataFrame, table: str, path: str) -> DataFrame:
    """Writes the unloadable lines, with reasons, to ``table``; reads it back."""
    bad_lines(lines).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return lines.sparkSession.table(table)


def read_landing_strict(lines: DataFrame) -> DataFrame:
    """Reads landed lines against the eight-column schema, failing on bad lines.

    Blank lines are skipped.  Any other line that is not one JSON object with
    distinct keys (ignoring case) makes the call fail with an error that names
    the line and the problem.  All lines are checked before any row is
    returned, so no part of a bad input is ever read.
    """
    parsed = with_parsed(spread(lines)).where(F.col("reason").isNull() | (F.col("reason") != "blank"))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "batch", "reason").first()
    if bad:
        raise ValueError(f"malformed landed line {bad.line_id} in batch {bad.batch}: {bad.reason}")
    return parsed.select(*event_columns())


def tolerant_field_scan(lines: DataFrame, field: str = "location") -> DataFrame:
    """One row per line whose key ``field`` (exact case) holds a JSON string.

    Malformed, blank and non-object lines, a missing key, and null, number,
    boolean, array or object values yield nothing and never fail the scan.
    Returns ``line_id`` and ``value``.
    """
    key = field.replace("\\", "\\\\").replace("'", "\\'")
    v = F.try_variant_get(F.try_parse_json(F.col("line")), f"$['{key}']", "variant")
    one_value = value_count(F.col("line")) == 1
    return (
        lines.where(one_value)
        .select("line_id", v.alias("v"))
        .where(F.schema_of_variant(F.col("v")) == "STRING")
        .select("line_id", F.col("v").cast("string").alias("value"))
    )


def landing_counts(lines: DataFrame) -> DataFrame:
    """Per batch: lines, unloadable lines, repeated lines, odd keys, missing fields.

    ``repeated_lines`` is lines minus distinct line texts in the batch
    (exact bytes).  ``odd_key_lines`` counts loadable lines with a key equal
    to a generator key ignoring case but not exactly; ``missing_field_lines``
    counts loadable lines where one of the eight fields is absent or null.
    """
    exact = F.array(*[F.lit(k) for k in GENERATOR_KEYS])
    lowered = F.array(*[F.lit(k.lower()) for k in GENERATOR_KEYS])
    loadable = F.col("reason").isNull()
    per_line = with_parsed(spread(lines)).select(
        "batch",
        "line",
        (~loadable).alias("bad"),
        F.when(
            loadable,
            F.exists(
                F.map_keys("raw"),
                lambda k: F.array_contains(lowered, F.lower(k)) & ~F.array_contains(exact, k),
            ),
        ).alias("odd"),
        F.when(loadable, F.exists(lowered, lambda c: F.col("fields").getItem(c).isNull())).alias("missing"),
    )
    per_text = per_line.groupBy("batch", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("bad").alias("bad_n"),
        F.count_if("odd").alias("odd_n"),
        F.count_if("missing").alias("missing_n"),
    )
    return per_text.groupBy("batch").agg(
        F.sum("n").alias("lines"),
        F.sum("bad_n").alias("bad_lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("odd_n").alias("odd_key_lines"),
        F.sum("missing_n").alias("missing_field_lines"),
    )

