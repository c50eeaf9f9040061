"""Small helpers for jobs that hand Arrow batches to Python and run in several passes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import ensure_checkpoint_dir, scratch_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hands Python at most ``rows`` rows at a time while the block's jobs run."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def saved(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as a Parquet table: smaller, and later jobs read only the columns they need."""
    path = scratch_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows that are equal in ``keys``, one table each.

    The rows must be sorted by the keys, which hold whole numbers without
    nulls.  Only one run and one batch are held at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and last != tuple(at[a]):
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(at[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def spread_join(rows: DataFrame, table: DataFrame, on: list[str], how: str = "left", slices: int = 256) -> DataFrame:
    """Adds the columns of ``table``, which has each key once, to all rows with that key.

    The rows of one key are dealt into slices, and the table's row is copied
    only to the slices that occur, so a key with a third of all rows is shared
    by many tasks.  Rows without a partner get nulls, or go if ``how`` is inner.
    """
    others = [c for c in rows.columns if c not in on]
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*others), F.lit(slices)).cast("int"))
    copies = dealt.select(*on, "_slice").distinct().join(table, on)
    return dealt.join(copies, [*on, "_slice"], how).drop("_slice")
