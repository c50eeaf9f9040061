"""Streaming ingest, live counts, de-duplication and merges across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickpulse import jobs
from clickpulse.streaming import ingest, merge
from tests import brute
from tests.oracle import rows_of_spark

CART = ["view", "addtocart", "removefromcart", "purchase"]


def _landing_parts(data_root, parts=4):
    """Splits the odd landing lines by batch into several Parquet files."""
    path = os.path.join(data_root, "odd", "landing_lines.parquet")
    table = pq.read_table(path)
    batches = sorted(set(table.column("batch").to_pylist()))
    groups = [batches[i::parts] for i in range(parts)]
    out = []
    for g in groups:
        mask = [b in set(g) for b in table.column("batch").to_pylist()]
        out.append(table.filter(mask))
    return out, [tuple(r.values()) for r in table.to_pylist()]


def _land(landing, tables, start):
    for i, t in enumerate(tables):
        pq.write_table(t, os.path.join(landing, f"part-{start + i:03d}.parquet"))


def _run_in_pieces(spark, data_root, run):
    """Lands files in two waves, running the job after each and once more idle."""
    tables, lines = _landing_parts(data_root)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(landing, tables[:2], 0)
    def stream():
        return ingest.landing_stream(spark, landing, max_files_per_trigger=1)

    run(stream())
    _land(landing, tables[2:], 2)
    run(stream())
    return run(stream()), lines


def test_ingest_exactly_once_across_restarts(spark, data_root):
    ck, table, quarantine = (tempfile.mkdtemp() for _ in range(3))
    result, lines = _run_in_pieces(
        spark, data_root, lambda s: ingest.ingest_landing(spark, s, ck, table + "/t", quarantine + "/q")
    )
    want = Counter()
    for line_id, batch, line in lines:
        reason, pairs = brute.classify(line)
        if reason is None:
            f = brute.fields(pairs)
            loc = None if f["location"] == "" else f["location"]
            want[(line_id, batch, *[f[c] for c in brute.COLUMNS[:7]], loc)] += 1
    assert rows_of_spark(result) == want
    bad = Counter((i, b, *brute.classify(line)[:1], line) for i, b, line in lines if brute.classify(line)[0])
    assert rows_of_spark(ingest.read_quarantine(spark, quarantine + "/q")) == bad


def _loadable(lines):
    for line_id, batch, line in lines:
        reason, pairs = brute.classify(line)
        if reason is None:
            yield line_id, batch, brute.fields(pairs)


def test_location_counts_stream(spark, data_root):
    ck, out = tempfile.mkdtemp(), tempfile.mkdtemp() + "/r"
    result, lines = _run_in_pieces(spark, data_root, lambda s: ingest.location_traffic_stream(spark, s, ck, out))
    want = Counter(f["location"] for _, _, f in _loadable(lines) if f["location"] is not None)
    assert rows_of_spark(result) == Counter({(k, v): 1 for k, v in want.items()})


def test_active_users_stream(spark, data_root):
    ck, out = tempfile.mkdtemp(), tempfile.mkdtemp() + "/r"
    result, lines = _run_in_pieces(spark, data_root, lambda s: ingest.active_users_stream(spark, s, ck, out))
    want = Counter(f["userid"] for _, _, f in _loadable(lines))
    assert rows_of_spark(result) == Counter({(k, v): 1 for k, v in want.items()})


def _item(url):
    return None if url is None else url.split("?")[-1]


def _cart_counts(lines):
    per = defaultdict(lambda: [0, 0, 0, 0, set()])
    for _, batch, f in _loadable(lines):
        item = _item(f["url"])
        if item is not None and f["action"] in CART:
            per[item][CART.index(f["action"])] += 1
            per[item][4].add(batch)
    return per


def test_item_cart_stream(spark, data_root):
    ck, out = tempfile.mkdtemp(), tempfile.mkdtemp() + "/r"
    result, lines = _run_in_pieces(spark, data_root, lambda s: ingest.item_cart_stream(spark, s, ck, out))
    want = Counter((k, *v[:4]) for k, v in _cart_counts(lines).items() if min(v[:4]) >= 1)
    assert rows_of_spark(result) == want


def test_line_dedup_stream(spark, data_root):
    ck, out = tempfile.mkdtemp(), tempfile.mkdtemp() + "/r"
    result, lines = _run_in_pieces(spark, data_root, lambda s: ingest.dedup_lines_stream(spark, s, ck, out))
    first = {}
    for line_id, batch, line in lines:
        key = (batch, line)
        first[key] = min(first.get(key, line_id), line_id)
    assert rows_of_spark(result) == Counter((i, b, l) for (b, l), i in first.items())


def test_merge_item_cart_counts(spark, data_root):
    ck, store = tempfile.mkdtemp(), tempfile.mkdtemp() + "/s"

    def run(s):
        merge.merge_stream(spark, s, ck, store, merge.merge_item_cart_counts)
        return merge.read_item_cart_counts(spark, store)

    result, lines = _run_in_pieces(spark, data_root, run)
    want = Counter((k, *v[:4], len(v[4])) for k, v in _cart_counts(lines).items())
    assert rows_of_spark(result) == want
    # merging batches that were merged already changes nothing
    again = merge.merge_item_cart_counts(spark, store, jobs.landing_lines(spark, os.path.join(data_root, "odd")))
    assert rows_of_spark(again) == want


def test_upsert_user_last_seen(spark, data_root):
    ck, store = tempfile.mkdtemp(), tempfile.mkdtemp() + "/s"

    def run(s):
        merge.merge_stream(spark, s, ck, store, merge.upsert_user_last_seen)
        return merge.read_user_last_seen(spark, store)

    result, lines = _run_in_pieces(spark, data_root, run)
    per = {}
    for _, _, f in _loadable(lines):
        if f["userid"] is None or f["logdate"] is None:
            continue
        try:
            if len(f["logdate"]) != 10:
                raise ValueError
            d = dt.date.fromisoformat(f["logdate"])
        except ValueError:
            continue
        last, locs, n = per.get(f["userid"], (None, set(), 0))
        if last is None or d > last:
            last, locs = d, set()
        if d == last and f["location"] is not None:
            locs = locs | {f["location"]}
        per[f["userid"]] = (last, locs, n + 1)
    want = Counter(
        (u, last, tuple(sorted(locs, key=lambda s: s.encode())), n) for u, (last, locs, n) in per.items()
    )
    assert rows_of_spark(result) == want


@pytest.mark.parametrize("merged", [merge.merge_item_cart_counts, merge.upsert_user_last_seen])
def test_merge_of_labels_spread_over_deliveries(spark, data_root, merged):
    lines = jobs.landing_lines(spark, os.path.join(data_root, "odd")).limit(600)
    whole = merged(spark, tempfile.mkdtemp() + "/s", lines)
    store = tempfile.mkdtemp() + "/s"
    for part in (0, 1, 1, 2):
        pieces = merged(spark, store, lines.where(lines.line_id % 3 == part))
    assert rows_of_spark(pieces) == rows_of_spark(whole)


@pytest.mark.parametrize(
    "job",
    [jobs.ingest_landing_once, jobs.streaming_location_traffic, jobs.streaming_line_dedup, jobs.merge_item_cart_counts],
)
def test_registered_stream_jobs_read_the_table(spark, data_root, job):
    assert job(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_micro_batches_write_few_files_per_partition(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "landing_lines.parquet")).repartition(40)
    folder = tempfile.mkdtemp()
    ingest._overwrite_partitions(lines, folder + "/t", ["batch"], files=2)
    for label in os.scandir(folder + "/t"):
        if label.is_dir():
            assert sum(f.endswith(".parquet") for f in os.listdir(label)) <= 2
    assert spark.read.parquet(folder + "/t").count() == lines.count()


def test_a_busy_partition_is_shared_by_as_many_files_as_it_needs(spark):
    rows = spark.range(1_000_000).selectExpr("id", "if(id % 100 = 0, 'quiet', 'busy') AS place")
    folder = tempfile.mkdtemp() + "/t"
    ingest._overwrite_partitions(rows, folder, ["place"], files=1)
    written = spark.read.parquet(folder)
    sizes = written.groupBy("place", "_metadata.file_path").count().collect()
    assert written.count() == 1_000_000 and max(r["count"] for r in sizes) < 2 * ingest.ROWS_PER_FILE
    assert sum(r.place == "quiet" for r in sizes) <= 2
