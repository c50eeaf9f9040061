"""Frequent item sets, rules and item similarity against exhaustive Python.

The frequent item sets are enumerated exactly with shopper bitsets (one
Python integer per item, one bit per basket), written to Parquet and
compared with the Spark result row for row in DuckDB, because the answer
holds millions of sets when a few shoppers cart nearly everything.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickpulse import jobs
from clickpulse.operators import baskets
from tests.oracle import assert_same, duck


def _baskets(data_dir):
    rows = duck(data_dir).execute(
        "SELECT userid, list(DISTINCT string_split(url, '?')[-1]) FROM click_log "
        "WHERE userid IS NOT NULL AND url IS NOT NULL AND action IN ('addtocart', 'purchase') GROUP BY 1"
    ).fetchall()
    return [set(items) for _, items in rows]


def _eclat(bsk, min_support):
    """Every item set held by at least ``min_support`` baskets, with its support."""
    bits = {}
    for pos, b in enumerate(bsk):
        for item in b:
            bits[item] = bits.get(item, 0) | (1 << pos)
    items = sorted((i for i, t in bits.items() if t.bit_count() >= min_support), key=lambda s: s.encode())
    out = []

    def grow(prefix, tids, candidates):
        for n, (item, t) in enumerate(candidates):
            joined = t if tids is None else tids & t
            support = joined.bit_count()
            if support < min_support:
                continue
            current = prefix + [item]
            out.append((current, support))
            grow(current, joined, candidates[n + 1 :])

    grow([], None, [(i, bits[i]) for i in items])
    return out


def _same_rows(spark_df, arrow_table):
    folder = tempfile.mkdtemp(prefix="basket-check-")
    spark_df.write.parquet(f"{folder}/spark")
    pq.write_table(arrow_table, f"{folder}/python.parquet")
    con = duckdb.connect()
    cols = ", ".join(arrow_table.column_names)
    a = f"SELECT {cols} FROM read_parquet('{folder}/spark/*.parquet')"
    b = f"SELECT {cols} FROM read_parquet('{folder}/python.parquet')"
    extra = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {b})").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM ({b} EXCEPT ALL {a})").fetchone()[0]
    return extra, missing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_itemsets_and_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    bsk = _baskets(d)
    found = _eclat(bsk, math.ceil(0.01 * len(bsk)))
    sets = pa.table(
        {
            "items": [s for s, _ in found],
            "size": pa.array([len(s) for s, _ in found], pa.int32()),
            "support": pa.array([n for _, n in found], pa.int64()),
        }
    )
    assert _same_rows(jobs.frequent_itemsets(spark, d), sets) == (0, 0)
    two = [(s, n) for s, n in found if len(s) == 2]
    pairs = pa.table(
        {
            "item_a": [s[0] for s, _ in two],
            "item_b": [s[1] for s, _ in two],
            "support": pa.array([n for _, n in two], pa.int64()),
        }
    )
    assert _same_rows(jobs.frequent_item_pairs(spark, d), pairs) == (0, 0)


def test_association_rules(spark, data_root):
    d = os.path.join(data_root, "odd")
    bsk = _baskets(d)
    found = _eclat(bsk, math.ceil(0.01 * len(bsk)))
    support = {frozenset(s): n for s, n in found}
    ante, cons, sup, conf, lift = [], [], [], [], []
    for s, n in found:
        if len(s) < 2:
            continue
        whole = frozenset(s)
        for y in s:
            c = n / support[whole - {y}]
            if c >= 0.3:
                ante.append(sorted(whole - {y}, key=lambda t: t.encode()))
                cons.append(y)
                sup.append(n)
                conf.append(round(c, 9))
                lift.append(round(c / (support[frozenset([y])] / len(bsk)), 9))
    rules = pa.table(
        {"antecedent": ante, "consequent": cons, "support": pa.array(sup, pa.int64()), "confidence": conf, "lift": lift}
    )
    got = jobs.item_association_rules(spark, d)
    from pyspark.sql import functions as F

    got = got.withColumn("confidence", F.round("confidence", 9)).withColumn("lift", F.round("lift", 9))
    assert _same_rows(got, rules) == (0, 0)


def test_rules_on_made_up_baskets(spark):
    # made-up click rows for the test: three shoppers' carts
    rows = [
        ("a", "h/addtocart/item?X", "addtocart"),
        ("a", "h/purchase/item?Y", "purchase"),
        ("b", "h/addtocart/item?X", "addtocart"),
        ("b", "h/addtocart/item?Y", "addtocart"),
        ("c", "h/addtocart/item?X", "addtocart"),
        ("c", "h/view/item?Y", "view"),
    ]
    events = spark.createDataFrame(rows, "userid string, url string, action string")
    got = {(tuple(r.antecedent), r.consequent, r.support, round(r.confidence, 6), round(r.lift, 6))
           for r in baskets.item_association_rules(events).collect()}
    assert got == {(("X",), "Y", 2, round(2 / 3, 6), 1.0), (("Y",), "X", 2, 1.0, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_similarity_matches_duckdb_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(jobs.item_similarity(spark, d), duck(d), baskets.ITEM_SIMILARITY_SQL, digits=9)


def test_item_products_in_small_pieces(spark):
    # made-up entries for the test: one shopper holds every item
    rows = [("all", i, 1.0 + i % 3) for i in range(50)] + [(f"u{u}", (u * i) % 50, 2.0) for u in range(1, 30) for i in (1, 2)]
    rows = list({(u, i): (u, i, n) for u, i, n in rows}.values())
    want = defaultdict(float)
    for u, i, n in rows:
        for v, j, m in rows:
            if u == v and i <= j:
                want[i, j] += n * m
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        entries = spark.createDataFrame(rows, "userid string, idx int, n double")
        got = {(r.i, r.j): r.dot for r in baskets.item_products(entries, at_once=60).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(want)


def test_no_cached_data_remains(spark, data_root):
    spark.catalog.clearCache()
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.frequent_item_pairs(spark, os.path.join(data_root, "odd")).count()
    jobs.frequent_itemsets(spark, os.path.join(data_root, "odd")).count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before
