"""Tables kept current by merging landed batches into them.

A store is a folder with, for every batch label, the label's own partial
result and the ids of the lines merged into it.  A merge takes the lines whose
ids are new, folds them into the partial results of their labels, and writes
both for these labels only, as a new version.  It is committed by one write to
the ledger, which names the current version of each label; a merge cut short
leaves an unreferenced version that the next merge overwrites.

A label may therefore receive lines in any number of deliveries, and a line
delivered again changes nothing.  Reading a table sums the partial results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, cart_counts, item_of, parse_day
from clickpulse.functions.landing import field, with_parsed
from clickpulse.streaming.ingest import _read_or_empty, run_until_caught_up

LEDGER_SCHEMA = "batch string, version bigint"
LINES_SCHEMA = "batch string, line_id bigint"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, f"{root.rstrip('/')}/ledger", LEDGER_SCHEMA)


def _current(spark: SparkSession, root: str, part: str, schema: str, labels: list[str] | None = None) -> DataFrame:
    """The rows of one part of the store in each label's current version.

    With ``labels``, only the versions that hold these labels are read.
    """
    latest = _ledger(spark, root).groupBy("batch").agg(F.max("version").alias("version"))
    rows = _read_or_empty(spark, f"{root.rstrip('/')}/{part}", f"{schema}, version bigint")
    if labels is not None:
        latest = latest.where(F.col("batch").isin(labels))
        # At most one version per label.
        versions = [r.version for r in latest.select("version").distinct().collect()]
        rows = rows.where(F.col("version").isin(versions) & F.col("batch").isin(labels))
    return rows.join(latest, ["batch", "version"]).drop("version")


def _merge(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    schema: str,
    partial: Callable[[DataFrame], DataFrame],
    folded: Callable[[DataFrame, list[str]], DataFrame],
) -> None:
    """Merges the lines whose ids are not in the store yet."""
    arrived = [r.batch for r in lines.select("batch").distinct().collect()]
    merged = _current(spark, root, "lines", LINES_SCHEMA, arrived)
    fresh = lines.dropDuplicates(["batch", "line_id"]).join(merged, ["batch", "line_id"], "left_anti")
    labels = [r.batch for r in fresh.select("batch").distinct().collect()]
    if not labels:
        return
    version = (_ledger(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    before = _current(spark, root, "partials", schema, labels)
    parts = {
        "partials": folded(before.unionByName(partial(fresh)), ["batch"]),
        "lines": merged.where(F.col("batch").isin(labels)).unionByName(fresh.select("batch", "line_id")),
    }
    for part, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{part}/version={version}")
    spark.createDataFrame([(b, version) for b in labels], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/ledger"
    )


ITEM_CART_SCHEMA = "batch string, item string, " + ", ".join(f"{a}_count bigint" for a in CART_ACTIONS)


def _item_cart(lines: DataFrame) -> DataFrame:
    parsed = with_parsed(lines).where(F.col("reason").isNull())
    return (
        parsed.select("batch", item_of(field("url")).alias("item"), field("action"))
        .where(F.col("item").isNotNull() & F.col("action").isin(CART_ACTIONS))
        .groupBy("batch", "item")
        .agg(*cart_counts())
    )


def _fold_item_cart(partials: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(f"{a}_count").cast("bigint").alias(f"{a}_count") for a in CART_ACTIONS]
    labels = [] if keys else [F.count_distinct("batch").alias("batches")]
    return partials.groupBy(*keys, "item").agg(*sums, *labels)


def read_item_cart_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Per item: the four cart-action counts and the number of labels that contributed."""
    return _fold_item_cart(_current(spark, store_root, "partials", ITEM_CART_SCHEMA), [])


def merge_item_cart_counts(spark: SparkSession, store_root: str, lines: DataFrame) -> DataFrame:
    """Adds the cart-action counts per item of new lines to the store.

    Counts cover loadable lines whose action is one of the four cart actions.
    Returns the table after the merge.
    """
    _merge(spark, store_root, lines, ITEM_CART_SCHEMA, _item_cart, _fold_item_cart)
    return read_item_cart_counts(spark, store_root)


LAST_SEEN_SCHEMA = "batch string, userid string, last_date date, last_locations array<string>, events bigint"


def _last_seen(lines: DataFrame) -> DataFrame:
    parsed = with_parsed(lines).where(F.col("reason").isNull())
    rows = parsed.select("batch", field("userid"), parse_day(field("logdate")).alias("last_date"), field("location"))
    return (
        rows.where(F.col("userid").isNotNull() & F.col("last_date").isNotNull())
        .groupBy("batch", "userid", "last_date")
        .agg(F.collect_set("location").alias("last_locations"), F.count(F.lit(1)).alias("events"))
    )


def _fold_last_seen(partials: DataFrame, keys: list[str]) -> DataFrame:
    both = partials.groupBy(*keys, "userid").agg(
        F.max("last_date").alias("last_date"),
        F.collect_set(F.struct("last_date", "last_locations")).alias("parts"),
        F.sum("events").cast("bigint").alias("events"),
    )
    on_last = F.filter("parts", lambda p: p["last_date"] == F.col("last_date"))
    places = F.flatten(F.transform(on_last, lambda p: p["last_locations"]))
    return both.select(*keys, "userid", "last_date", F.array_sort(F.array_distinct(places)).alias("last_locations"), "events")


def read_user_last_seen(spark: SparkSession, store_root: str) -> DataFrame:
    """Per shopper: last valid day, distinct locations seen that day, events."""
    return _fold_last_seen(_current(spark, store_root, "partials", LAST_SEEN_SCHEMA), [])


def upsert_user_last_seen(spark: SparkSession, store_root: str, lines: DataFrame) -> DataFrame:
    """Merges new lines into each shopper's last day, its locations and event count.

    Lines without a shopper or with an unreadable log date are ignored.
    Returns the table after the upsert.
    """
    _merge(spark, store_root, lines, LAST_SEEN_SCHEMA, _last_seen, _fold_last_seen)
    return read_user_last_seen(spark, store_root)


def merge_stream(spark: SparkSession, lines: DataFrame, checkpoint: str, store_root: str, merge) -> None:
    """Applies ``merge(spark, store_root, micro_batch)`` to each micro-batch of a line stream."""
    run_until_caught_up(
        lines.writeStream.foreachBatch(lambda batch, _epoch: merge(spark, store_root, batch)), checkpoint
    )
