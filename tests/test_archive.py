"""Archive lifecycle and generator."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.plans import generator
from clickpulse.sources.landing import LANDING_SCHEMA
from tests.oracle import  rows_of_spark


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_maintenance_runs_all_steps(spark, data_root):
    out = jobs.archive_maintenance(spark, os.path.join(data_root, "odd"))
    steps = {r.step for r in out.collect()}
    assert {"pack", "open"} <= steps


def test_generator_independent_of_partitioning(spark, data_root):
    vocab = generator.vocabularies(jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "word_lists"))
    one = generator.generate_events(spark, 5000, 7, dt.date(2026, 9, 2), vocab, partitions=1)
    eight = generator.generate_events(spark, 5000, 7, dt.date(2026, 9, 2), vocab, partitions=8)
    other = generator.generate_events(spark, 5000, 8, dt.date(2026, 9, 2), vocab, partitions=8)
    assert rows_of_spark(one) == rows_of_spark(eight)
    assert rows_of_spark(one) != rows_of_spark(other)


def test_generator_distributions(spark, data_root):
    vocab = generator.vocabularies(jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "word_lists"))
    assert [len(vocab[k]) for k in generator.VOCABULARIES] == [20, 31, 24, 6]
    n = 40000
    ev = generator.generate_events(spark, n, 1, dt.date(2026, 9, 2), vocab)
    rows = ev.collect()
    assert len(rows) == n
    assert all(v is not None for r in rows for v in r)
    lo, hi = "2026-03-04", "2026-08-23"
    for r in rows:
        assert r.userid in vocab["users"] and r.location in vocab["locations"]
        assert r.url == f"{generator.URL_HOST}/{r.action}/item?" + r.url.split("/item?", 1)[1]
        assert r.url.split("/item?", 1)[1] in vocab["items"]
        assert lo <= r.logdate < hi and r.logdate == r.logtime[:10]
        assert 100 <= int(r.logtime[20:]) <= 999 and len(r.logtime) == 23
        assert (r.payment_method in vocab["payment_methods"]) if r.action == "purchase" else r.payment_method == "NA"
        assert r.sessionid.startswith("Sess_cs") and 10**9 <= int(r.sessionid[7:]) < 2 * 10**9
    actions = ev.groupBy("action").count().collect()
    assert all(abs(a["count"] - n / 4) < 5 * (n * 0.25 * 0.75) ** 0.5 for a in actions)
    hours = {int(r.logtime[11:13]) for r in rows}
    assert hours == set(range(24))
    assert ev.where(F.col("logtime").isNull()).count() == 0


def test_vocabulary_entries_lose_white_space_of_any_kind(spark):
    rows = [(name, i, f"\t a {i}\r\n") for name in generator.VOCABULARIES for i in (1, 2)]
    words = generator.vocabularies(spark.createDataFrame(rows, "list_name string, pos int, entry string"))
    assert all(entries == ["a 1", "a 2"] for entries in words.values())
