"""Data-quality jobs over the loaded click events.

Every job reads the events once.  Column profiles and copy counts group on
the values themselves.  Most of these occur once, so a task does not collect
them before the shuffle: it only sums up equal ones among a few thousand rows
at a time, which keeps very common values from piling up in one task.  Rule
counts are a single global aggregate.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickpulse.functions.columns import CART_ACTIONS, EVENT_COLUMNS, item_of, parse_day
from clickpulse.functions.sql import day_sql


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each column's values with their number, for some rows at a time."""
    for batch in batches:
        for name in batch.schema.names:
            values, counts = pc.value_counts(batch.column(name)).flatten()
            yield pa.record_batch({"column_name": pa.repeat(name, len(values)), "value": values, "n": counts})


def _row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct row with its number, for some rows at a time."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from counted.rename_columns([*batch.schema.names, "n"]).to_batches()


def _copies(events: DataFrame) -> DataFrame:
    """Each distinct event row with its number of ``copies`` (null matches null)."""
    columns = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    rows = events.select(*[F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS]).mapInArrow(_row_counts, f"{columns}, n long")
    return rows.repartition(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.sum("n").alias("copies"))


def column_profile(events: DataFrame) -> DataFrame:
    """Per column: nulls, blanks, distinct non-null values and longest value.

    The eight columns are turned into (column_name, value) pairs and grouped
    on both, so each distinct value is counted once per column; a second,
    small aggregate sums the groups per column.
    """
    values = events.select(*[F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS])
    pairs = values.mapInArrow(_value_counts, "column_name string, value string, n long")
    per_value = pairs.repartition("column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(r"^\s*$"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    return profile.select(
        "column_name",
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        "distinct_values",
        "max_length",
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blanks,
       count(DISTINCT {c}) AS distinct_values,
       CAST(max(length({c})) AS INTEGER) AS max_length
FROM click_log"""
    for c in EVENT_COLUMNS
)


def _rules() -> dict[str, F.Column]:
    action, url, pay = F.col("action"), F.col("url"), F.col("payment_method")
    other = [a for a in CART_ACTIONS if a != "purchase"]
    return {
        "null_userid": F.col("userid").isNull(),
        "unknown_action": action.isNull() | ~action.isin(CART_ACTIONS),
        "bad_logdate": parse_day("logdate").isNull(),
        "logdate_mismatch": F.col("logdate").isNotNull()
        & F.col("logtime").isNotNull()
        & (F.col("logdate") != F.substring("logtime", 1, 10)),
        "payment_mismatch": ((action == "purchase") & (pay.isNull() | (pay == "NA")))
        | (action.isin(other) & ~pay.eqNullSafe("NA")),
        "url_action_mismatch": url.isNotNull()
        & action.isNotNull()
        & ~url.contains(F.concat(F.lit("/"), action, F.lit("/"))),
        "missing_item": url.isNull() | ~url.contains("?") | url.endswith("?"),
    }


def event_rule_violations(events: DataFrame) -> DataFrame:
    """Rows breaking each of seven basic event rules (all seven listed)."""
    rules = _rules()
    counts = events.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return counts.select(
        F.stack(
            F.lit(len(rules)), *[x for name in rules for x in (F.lit(name), F.col(name))]
        ).alias("rule", "rows")
    )


EVENT_RULE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT
    count(*) FILTER (WHERE userid IS NULL) AS null_userid,
    count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view','addtocart','removefromcart','purchase')) AS unknown_action,
    count(*) FILTER (WHERE ({day_sql()}) IS NULL) AS bad_logdate,
    count(*) FILTER (WHERE logdate IS NOT NULL AND logtime IS NOT NULL AND logdate <> left(logtime, 10)) AS logdate_mismatch,
    count(*) FILTER (WHERE (action = 'purchase' AND (payment_method IS NULL OR payment_method = 'NA'))
                        OR (action IN ('view','addtocart','removefromcart') AND payment_method IS DISTINCT FROM 'NA')) AS payment_mismatch,
    count(*) FILTER (WHERE url IS NOT NULL AND action IS NOT NULL AND NOT contains(url, '/' || action || '/')) AS url_action_mismatch,
    count(*) FILTER (WHERE url IS NULL OR NOT contains(url, '?') OR ends_with(url, '?')) AS missing_item
  FROM click_log)
UNPIVOT (rows FOR rule IN (null_userid, unknown_action, bad_logdate, logdate_mismatch,
                           payment_mismatch, url_action_mismatch, missing_item))
"""


def duplicate_events(events: DataFrame) -> DataFrame:
    """Each distinct event row that occurs at least twice, with its copies."""
    return _copies(events).where(F.col("copies") >= 2)


DUPLICATE_EVENTS_SQL = """
SELECT userid, sessionid, action, url, logtime, payment_method, logdate, location, count(*) AS copies
FROM click_log GROUP BY ALL HAVING count(*) >= 2
"""


def dedup_events(events: DataFrame) -> DataFrame:
    """The events with exact repeated rows collapsed (null matches null)."""
    return _copies(events).select(*EVENT_COLUMNS)


DEDUP_CLICK_LOG_SQL = """
SELECT DISTINCT userid, sessionid, action, url, logtime, payment_method, logdate, location FROM click_log
"""

# The generator's event window: events fall from 182 days to 10 days before a run day.
WINDOW_START_DAYS = 182
WINDOW_END_DAYS = 10


def late_events(events: DataFrame, as_of: dt.date = dt.date(2026, 9, 2)) -> DataFrame:
    """Events dated outside [as_of - 182 days, as_of - 10 days), with their age."""
    day = parse_day("logdate")
    start = F.date_sub(F.lit(as_of), WINDOW_START_DAYS)
    end = F.date_sub(F.lit(as_of), WINDOW_END_DAYS)
    return (
        events.withColumn("_d", day)
        .where(F.col("_d").isNotNull() & ((F.col("_d") < start) | (F.col("_d") >= end)))
        .select(*EVENT_COLUMNS, F.datediff(F.lit(as_of), F.col("_d")).cast("int").alias("days_before"))
    )


LATE_EVENTS_SQL = f"""
SELECT userid, sessionid, action, url, logtime, payment_method, logdate, location,
       CAST(DATE '2026-09-02' - d AS INTEGER) AS days_before
FROM (SELECT *, {day_sql()} AS d FROM click_log)
WHERE d IS NOT NULL AND (d < DATE '2026-09-02' - INTERVAL 182 DAY OR d >= DATE '2026-09-02' - INTERVAL 10 DAY)
"""


@F.pandas_udf(StringType())
def _normal_form(items: pd.Series) -> pd.Series:
    return items.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def item_name_variants(events: DataFrame) -> DataFrame:
    """Item names that differ only in case, surrounding white space or Unicode form.

    Events are first counted per raw item spelling; only the distinct
    spellings pass through the (vectorised) Unicode normaliser, never the
    events themselves.
    """
    per_item = (
        events.where(F.col("url").isNotNull())
        .groupBy(item_of("url").alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_item.withColumn("norm_item", _normal_form("item"))
        .groupBy("norm_item")
        .agg(
            F.array_sort(F.collect_list("item")).alias("spellings"),
            F.sum("n").alias("events"),
        )
        .where(F.size("spellings") >= 2)
    )


