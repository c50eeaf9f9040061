"""Estimates, samples and name variants checked against exact or brute-force answers."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from clickpulse import jobs
from tests.oracle import duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_estimate_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(
        duck(d)
        .execute("SELECT location, count(DISTINCT userid) FROM click_log WHERE location IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    got = {r.location: r.approx_users for r in jobs.approx_distinct_users_per_location(spark, d).collect()}
    assert set(got) == set(exact)
    for loc, n in exact.items():
        assert abs(got[loc] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sessions_estimate_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(
        duck(d)
        .execute(
            "SELECT TRY_CAST(logdate AS DATE) d, count(DISTINCT sessionid) FROM click_log "
            "WHERE regexp_full_match(logdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND d IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.logdate: r.approx_sessions for r in jobs.approx_distinct_sessions_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_items(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    views = dict(
        duck(d)
        .execute(
            "SELECT string_split(url, '?')[-1], count(*) FROM click_log "
            "WHERE action = 'view' AND url IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    total = sum(views.values())
    got = {r.item: r.approx_views for r in jobs.approx_top_items(spark, d).collect()}
    for item, n in views.items():
        if n >= 0.01 * total:
            assert abs(got[item] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert item not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_quantiles(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = sorted(
        n for (n,) in duck(d).execute(
            "SELECT count(*) FROM click_log WHERE userid IS NOT NULL GROUP BY userid"
        ).fetchall()
    )
    users = len(counts)
    got = {r.quantile: r.events for r in jobs.approx_user_activity_quantiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == counts[-1]
    for q, v in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and any(abs(r - q * users) <= 0.01 * users + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uniform_sample_laws(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    everything = rows_of_spark(jobs.click_log(spark, d))
    sample = rows_of_spark(jobs.sample_click_log(spark, d))
    assert all(everything[row] >= n for row, n in sample.items())
    n, f = sum(everything.values()), 0.01
    assert abs(sum(sample.values()) - n * f) <= 4 * math.sqrt(n * f * (1 - f))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_laws(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    events = jobs.click_log(spark, d)
    everything = rows_of_spark(events)
    sample = rows_of_spark(jobs.stratified_location_sample(spark, d))
    assert all(everything[row] >= n for row, n in sample.items())
    per_loc = Counter()
    for row, n in everything.items():
        if row[7] is not None:
            per_loc[row[7]] += n
    kept = Counter()
    for row, n in sample.items():
        kept[row[7]] += n
    assert None not in kept
    t = 1000
    for loc, n in per_loc.items():
        if n <= t:
            assert kept[loc] == n
        else:
            assert abs(kept[loc] - t) <= 4 * math.sqrt(t * (1 - t / n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_name_variants_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    per_item = duck(d).execute(
        "SELECT string_split(url, '?')[-1], count(*) FROM click_log WHERE url IS NOT NULL GROUP BY 1"
    ).fetchall()
    groups = defaultdict(lambda: [set(), 0])
    for item, n in per_item:
        norm = unicodedata.normalize("NFC", item).strip().lower()
        groups[norm][0].add(item)
        groups[norm][1] += n
    want = Counter(
        (norm, tuple(sorted(sp, key=lambda s: s.encode("utf-8"))), n)
        for norm, (sp, n) in groups.items()
        if len(sp) >= 2
    )
    assert rows_of_spark(jobs.item_name_variants(spark, d)) == want
