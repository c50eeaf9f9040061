"""Input tables, scratch space and published catalog tables.

Published reports are catalog tables whose files live under a folder the
caller chooses, so they stay readable by name after the job and survive
the loss of any executor.  Scratch folders are made under the shared
folder the cluster names in ``spark.checkpoint.dir``; a machine-local
folder is only chosen when that setting is absent and Spark runs locally.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import reports


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern that a file stream can watch for the table's files."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for scratch tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh local folder is made and recorded in the session so
    that later calls reuse it; on a cluster an unset value is an error,
    because a machine-local folder would vanish with its executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="clickpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint`` at the shared root when it has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder path under the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{shared_root(spark)}/clickpulse/{safe}-{uuid.uuid4().hex[:12]}"


def scratch_table(purpose: str) -> str:
    """A fresh catalog table name for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the catalog table ``table`` with ``df`` and read it back.

    The table's files live at ``path``.  Earlier content under the name is
    dropped wholly (an overwrite, never an append), an empty ``df`` leaves
    an empty table with the full schema, and the result is read by name.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """Scan a published report by its catalog name."""
    return spark.table(table)


# Most bytes a derived lookup table may hold to be broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Materialises a derived lookup table and broadcasts it when it is small.

    The table is checkpointed into the shared checkpoint folder (computed
    once, lineage cut) and measured: the length of each row as JSON, plus 16
    bytes a row and column.  Up to ``max_bytes`` it is marked for broadcast,
    otherwise it is returned as is and joins against it shuffle, with
    adaptive execution splitting any skewed key.  The rows joined are the
    same either way.
    """
    ensure_checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 16 * (1 + len(df.columns))
    size = saved.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return F.broadcast(saved) if size <= max_bytes else saved


def register_views(events: DataFrame, prefix: str = "") -> list[str]:
    """Exposes events and their per-action counts to SQL as temporary views.

    Creates ``<prefix>clickstream`` (the events with ``item`` added) and
    ``<prefix>item_action_counts`` and ``<prefix>user_action_counts``
    (rows per key and cart action).  Returns the view names.
    """
    views = {
        f"{prefix}clickstream": reports.enriched_events(events),
        f"{prefix}item_action_counts": reports.action_counts(events, "item"),
        f"{prefix}user_action_counts": reports.action_counts(events, "userid"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
