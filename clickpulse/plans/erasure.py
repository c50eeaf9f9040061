"""Erasing shoppers from the click table and from the archived raw lines.

Both are catalog tables in partitions.  Only partitions that hold something to
erase are written again, without it; all others keep their files.  A partition
that loses all its rows is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS, parse_day
from clickpulse.functions.landing import with_parsed
from clickpulse.plans.archive import Archive, _drop_partitions, _quote, _session_setting
from clickpulse.sources.tables import ensure_checkpoint_dir

# Adds ``erased_for`` to rows: the shoppers for whom a row must go, or an empty array.
Marking = Callable[[DataFrame], DataFrame]

# Partitions that a task writes side by side; it sorts its rows only if it meets more.
# By Spark's defaults a task reads at most this many files, each of one partition.
OPEN_PARTITIONS = 32


def clicks_of(userids: list[str]) -> Marking:
    """Marks clicks whose userid is listed, byte for byte."""

    def mark(clicks: DataFrame) -> DataFrame:
        listed = F.coalesce(F.col("userid").isin(userids), F.lit(False))
        return clicks.withColumn("erased_for", F.when(listed, F.array("userid")).otherwise(F.array().cast("array<string>")))

    return mark


def lines_about(userids: list[str]) -> Marking:
    """Marks raw lines that are about listed shoppers.

    A JSON object is about those whom a key ``userid``, in any case, names as
    text.  A line that is no JSON may have lost its structure, so it is about
    all whose name it contains anywhere.  Every line is searched for all names
    at once by an automaton that each task builds from the list.  Only lines
    with a name, or with a backslash that may spell one, are parsed.
    """

    def names_within(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ahocorasick.Automaton()
        for userid in userids:
            names.add_word(userid, userid)
        names.make_automaton()
        for lines in batches:
            yield lines.map(lambda line: sorted({name for _, name in names.iter(line)}) if line and len(names) else [])

    search = F.pandas_udf(names_within, "array<string>")

    def mark(lines: DataFrame) -> DataFrame:
        searched = lines.withColumn("within", search("line"))
        # An empty name is in every line.
        may_name = (F.size("within") > 0) | F.contains("line", F.lit("\\")) | F.lit("" in userids)
        parsed = with_parsed(searched.withColumn("suspect", F.when(may_name, F.col("line"))), "suspect")
        entries = F.map_entries(F.from_json("suspect", "map<string,variant>"))
        named = F.filter(entries, lambda e: (F.lower(e["key"]) == "userid") & (F.schema_of_variant(e["value"]) == "STRING"))
        listed = F.filter(F.transform(named, lambda e: e["value"].cast("string")), lambda name: name.isin(userids))
        broken = F.col("reason") == "not_json"
        return (
            parsed.withColumn("erased_for", F.when(broken, F.col("within")).otherwise(F.array_distinct(listed)))
            .withColumn("erased_for", F.coalesce("erased_for", F.array().cast("array<string>")))
            .select(*lines.columns, "erased_for")
        )

    return mark


def erase(spark: SparkSession, table: str, mark: Marking) -> DataFrame:
    """Removes the marked rows from a partitioned table; returns rows removed per userid.

    Raises if a marked row is left afterwards.
    """
    ensure_checkpoint_dir(spark)
    by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    found = mark(spark.table(table)).select(*by, F.posexplode("erased_for").alias("place", "userid"))
    # A row that goes for several shoppers counts for each, but is one row of its partition.
    counts = [F.count("*").alias("rows"), F.count_if(F.col("place") == 0).alias("marked")]
    removed = found.groupBy(*by, "userid").agg(*counts).checkpoint(eager=True)
    # One row per partition that is to be written again.
    marked = {tuple(r[c] for c in by): r.marked for r in removed.groupBy(*by).agg(F.sum("marked").alias("marked")).collect()}
    touched = list(marked)
    if touched:

        def within(rows: DataFrame) -> DataFrame:
            parts = spark.createDataFrame(touched, removed.select(*by).schema).toDF(*[f"_{c}" for c in by])
            first = [r[0] for r in touched]
            pruned = rows.where(F.col(by[0]).isin([v for v in first if v is not None]) | (F.col(by[0]).isNull() if None in first else F.lit(False)))
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
            return pruned.join(F.broadcast(parts), same, "left_semi")

        # Only files' row counts are read for this.
        held = within(spark.table(table)).groupBy(*by).agg(F.count("*").alias("rows")).collect()
        emptied = [values for r in held if r.rows == marked[values := tuple(r[c] for c in by)]]
        staying = mark(within(spark.table(table))).where("size(erased_for) = 0").drop("erased_for")
        with (
            # New files replace those of their partitions once all are written, so the table can be read meanwhile.
            _session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
            _session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)),
        ):
            staying.write.insertInto(table, overwrite=True)
        _drop_partitions(spark, table, [_partition(by, values) for values in emptied])
        if not mark(within(spark.table(table))).where("size(erased_for) > 0").isEmpty():
            raise RuntimeError(f"{table} still holds rows that were to be erased")
    return removed.groupBy("userid").agg(F.sum("rows").alias("rows"))


def _partition(by: list[str], values: tuple) -> str:
    named = [f"{c} = {'null' if v is None else _quote(str(v))}" for c, v in zip(by, values, strict=True)]
    return f"PARTITION ({', '.join(named)})"


def click_table_by_month(events: DataFrame, table: str) -> None:
    """Stores events as the managed table ``table``, partitioned by the month of their log date."""
    month = F.trunc(parse_day("logdate"), "month").alias("month")
    events.select(*EVENT_COLUMNS, month).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").saveAsTable(table)


def erase_shoppers(spark: SparkSession, userids: list[str], clicks: str, archive: Archive) -> DataFrame:
    """Erases shoppers from the click table and both archive tables, with a receipt for each.

    Names match byte for byte.  The list is held by every task, so a very long
    one should be erased in parts.  Returns userid, click_rows and
    archived_lines, also for shoppers of whom nothing was found; a line about
    several listed shoppers counts for each.  Erasing again gives zeros.
    """
    asked = spark.createDataFrame([(u,) for u in sorted(set(userids))], "userid string")
    from_clicks = erase(spark, clicks, clicks_of(userids)).withColumnRenamed("rows", "click_rows")
    parts = [erase(spark, table, lines_about(userids)) for table in (archive.raw, archive.packed)]
    from_lines = parts[0].union(parts[1]).groupBy("userid").agg(F.sum("rows").alias("archived_lines"))
    return asked.join(from_clicks, "userid", "left").join(from_lines, "userid", "left").fillna(0)
