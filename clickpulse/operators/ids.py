"""Dense integer ids for the distinct values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, key: str, id_col: str, buckets: int = 1024) -> DataFrame:
    """Numbers the distinct values of ``key`` 0, 1, 2, ... without one big task.

    Values are hashed into ``buckets``; each bucket is numbered by its own
    window and offset by the sizes of the buckets before it (a table of
    ``buckets`` rows).  Returns (key, id_col) with ids below the count.
    """
    values = df.select(key).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    local = values.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    sizes = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_b").select(
        key, (F.col("_off") + F.col("_r") - 1).cast("int").alias(id_col)
    )
