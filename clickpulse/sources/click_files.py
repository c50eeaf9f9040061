"""A click table that is loaded by many small appends and merged now and then.

The table is a folder of Parquet files by location, and numbered lists that name
its files.  Readers take the newest list.  An append or a merge first writes new
files and then one new list, so it shows wholly or not at all, and one that was
stopped midway leaves only files that no list names.  Merged files stay where
they are, for readers who still use an older list; files that the newest list
does not name may be deleted once no such reader is left.  One writer works at a
time: of two that write the same list, the second fails.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS
from clickpulse.plans.archive import _session_setting
from clickpulse.streaming.ingest import _read_or_empty

EVENTS = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
FILES = "location string, path string, bytes bigint, rows bigint"

# New files that one job of a merge writes.
MERGED_AT_ONCE = 200


def merge_groups(files: list[Row], target_bytes: int) -> list[list[Row]]:
    """Files to be merged into one, so that at most one small file per location is left.

    Files under a quarter of the target are small.  Those of one location are
    dealt into groups of at least the target, or into one group if they hold less.
    """
    small = defaultdict(list)
    for file in files:
        if file.bytes < target_bytes / 4:
            small[file.location].append(file)
    groups = []
    for of_location in small.values():
        if len(of_location) < 2:
            continue
        first, size = len(groups), target_bytes
        for file in of_location:
            if size >= target_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file)
            size += file.bytes
        if size < target_bytes and len(groups) - first > 1:
            rest = groups.pop()
            groups[-1] += rest
    return groups


class ClickFiles:
    """The click table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self) -> tuple[int, DataFrame]:
        lists = _read_or_empty(self.spark, f"{self.root}/lists", f"{FILES}, list bigint")
        newest = lists.agg(F.max("list")).first()[0] or 0
        return newest, lists.where(F.col("list") == newest).drop("list")

    def files(self) -> DataFrame:
        """The table's files: location, path, bytes and rows."""
        return self._newest()[1]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], EVENTS)
        return self.spark.read.schema(EVENTS).option("basePath", f"{self.root}/data").parquet(*paths)

    def rows(self) -> DataFrame:
        """The table's rows, as of now."""
        return self._read([f.path for f in self.files().select("path").collect()]).select(*EVENT_COLUMNS)

    def _write(self, events: DataFrame) -> DataFrame:
        """Writes rows into new files, which no list names yet, and returns these."""
        folder = f"{self.root}/data/write={uuid.uuid4().hex}"
        events.select(*EVENT_COLUMNS).write.partitionBy("location").parquet(folder)
        return self._read([folder]).groupBy("location", _path().alias("path"), F.col("_metadata.file_size").alias("bytes")).agg(
            F.count("*").alias("rows")
        )

    def _publish(self, number: int, files: DataFrame) -> None:
        files.coalesce(1).write.mode("error").parquet(f"{self.root}/lists/list={number}")

    def append(self, events: DataFrame) -> None:
        """Adds rows; an empty location is stored as null."""
        newest, files = self._newest()
        written = self._write(events.hint("rebalance", "location"))
        self._publish(newest + 1, files.union(written))

    def _dealt(self, groups: list[list[Row]]) -> DataFrame:
        """The rows of the groups' files, with one partition for each group.

        The task that writes a new file reads the old ones itself: shuffled rows
        take many times the space of the Parquet files that they come from.
        """
        return reduce(DataFrame.union, [self._read([f.path for f in group]).coalesce(1) for group in groups])

    def _merge(self, groups: list[list[Row]]) -> None:
        newest, files = self._newest()
        merged = self.spark.createDataFrame([(f.path,) for group in groups for f in group], "path string")
        before = self._read([f.path for group in groups for f in group])
        # Otherwise Spark puts tables of one partition each together into one partition.
        with _session_setting(self.spark, "spark.sql.unionOutputPartitioning", "false"):
            written = self._write(self._dealt(groups))
        after = self._read([f.path for f in written.select("path").collect()])
        if _summary(before) != _summary(after):
            raise RuntimeError("merged files do not hold the rows of the files they were made from; the table is unchanged")
        self._publish(newest + 1, files.join(merged, "path", "left_anti").select(*files.columns).union(written))

    def compact(self, target_mb: float = 128) -> DataFrame:
        """Merges small files within each location, without changing a row.

        Only files under a quarter of ``target_mb`` are read and written again.
        Returns per location its rows and files before and after the merge.
        The list of files, but no row, passes through the driver.
        """
        before = self.files()
        # Merged files can come out smaller than their parts, so look again.
        while groups := merge_groups(self.files().collect(), int(target_mb * 1024 * 1024)):
            self._merge(groups[:MERGED_AT_ONCE])
        both = before.withColumn("merged", F.lit(False)).union(self.files().withColumn("merged", F.lit(True)))
        return both.groupBy("location").agg(
            F.sum(F.when(~F.col("merged"), F.col("rows"))).alias("rows_before"),
            F.sum(F.when(F.col("merged"), F.col("rows"))).alias("rows_after"),
            F.count_if(~F.col("merged")).alias("files_before"),
            F.count_if("merged").alias("files_after"),
        )


def _path():
    """The path of a row's file as Spark's readers take it; the metadata holds it encoded as a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _summary(events: DataFrame) -> Row:
    """The number of rows and a sum over their hashes, which no order changes."""
    return events.agg(F.count("*"), F.sum(F.xxhash64(*EVENT_COLUMNS).cast("decimal(20,0)"))).first()
