"""Erased shoppers and the report history, against plain Python and the daily reports."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.plans import erasure, history
from clickpulse.sources.landing import loadable_events
from tests import brute
from tests.oracle import rows_of_spark


def names_in(line: str, listed: set[str]) -> set[str]:
    reason, _ = brute.classify(line)
    if reason == "not_json":
        return {n for n in listed if n in line}
    value = json.loads(line, object_pairs_hook=lambda p: ("obj", p)) if reason != "blank" else None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return set()
    return {v for k, v in value[1] if k.lower() == "userid" and isinstance(v, str)} & listed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_receipts_equal_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    listed = {r.entry.strip() for r in jobs.read_table(spark, data_dir, "word_lists").where("list_name = 'users'").collect()} - {""}
    clicks = Counter(r.userid for r in jobs.click_log(spark, data_dir).collect())
    lines = Counter(n for r in jobs.landing_lines(spark, data_dir).collect() for n in names_in(r.line, listed))
    want = Counter((n, clicks[n], lines[n]) for n in listed)
    assert rows_of_spark(jobs.erase_shoppers(spark, data_dir)) == want


def test_kept_rows_are_written_once_and_not_sorted(spark, tmp_dir, monkeypatch):
    name = f"erase_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/db'")
    clicks = [("ann", "2026-01-03"), ("ann", "2026-02-03"), ("cy", "2026-02-03"), ("ann", "x"), ("cy", "x"), ("cy", "2026-03-03")]
    events = spark.createDataFrame([(u, "", None, "u", "t", "NA", d, "") for u, d in clicks], ", ".join(f"{c} string" for c in brute.COLUMNS))
    erasure.click_table_by_month(events, f"{name}.clicks")
    plans, insert, write = [], DataFrameWriter.insertInto, DataFrameWriter.parquet

    def inserted(writer, table, overwrite=None):
        writer._df.createOrReplaceTempView("staying")
        plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE {table} SELECT * FROM staying").first()[0])
        insert(writer, table, overwrite)

    def written(writer, *args, **kwargs):
        plans.append("set aside")
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", inserted)
    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    receipt = erasure.erase(spark, f"{name}.clicks", erasure.clicks_of(["ann"]))
    assert rows_of_spark(receipt) == Counter([("ann", 3)])
    assert len(plans) == 1 and "InsertIntoHadoopFsRelationCommand" in plans[0] and "Sort" not in plans[0]
    assert rows_of_spark(spark.table(f"{name}.clicks").select("userid", "logdate")) == Counter(c for c in clicks if c[0] == "cy")
    assert spark.sql(f"SHOW PARTITIONS {name}.clicks").count() == 3


def test_only_lines_that_may_name_someone_are_parsed(spark, monkeypatch):
    # Made-up lines for the test.
    lines = [
        ('{"userID": "ann"}', ["ann"]),
        ('{"userID": "\\u0061nn"}', ["ann"]),
        ('{"userID": "cy", "url": "http://x/ann"}', []),
        ('{"userID": "cy"}', []),
        ("bo, and no JSON", ["bo"]),
        ("no JSON", []),
        (None, []),
    ]
    parsed, parse = [], erasure.with_parsed

    def seen(rows, line="line"):
        parsed.append(rows.where(F.col(line).isNotNull()).count())
        return parse(rows, line)

    monkeypatch.setattr(erasure, "with_parsed", seen)
    rows = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "line_id long, line string")
    found = erasure.lines_about(["ann", "bo"])(rows).orderBy("line_id").collect()
    assert [r.erased_for for r in found] == [names for _, names in lines] and parsed == [4]
    nameless = spark.createDataFrame([('{"userID": ""}',), ('{"userID": "cy"}',)], "line string")
    assert [r.erased_for for r in erasure.lines_about([""])(nameless).collect()] == [[""], []]
