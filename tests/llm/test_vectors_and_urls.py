"""Embedding links and url rules against brute force, odd rows included."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import near_vectors, url_rules

NAN = float("nan")


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.35).tolist() for i in range(300)]
    vectors += [vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 8, [NAN] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 9, [2.0] * 9, [1.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, gap string"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    least = np.arange(len(unit))
    for _ in unit:
        least = np.where(linked, least, len(unit)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(least[i])) for i in range(len(unit))} | {
        i: (0, i) for i in range(len(unit), len(rows))
    }
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


@pytest.mark.parametrize("same", [True, False])
def test_blocks_are_compared_in_parts(same):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = np.zeros(3000, np.int64) if same else np.arange(3000) % 2
    weight = np.arange(3000) % 3 + 1
    columns = {"id": np.arange(3000), "weight": weight, "vector": [v.tobytes() for v in vectors], "block": block}
    group = pa.table(columns | {"low": np.zeros(3000, np.int64), "high": np.full(3000, block.max())})
    tracemalloc.start()
    ids, sums, edges = near_vectors.block_links(group, 0.9999)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    linked = (vectors @ vectors.T >= 0.9999) & (np.eye(3000) == 0)
    if not same:
        linked &= block[:, None] != block
    want = linked @ weight
    assert dict(zip(ids.tolist(), sums.tolist(), strict=True)) == {i: int(want[i]) for i in np.flatnonzero(want)}
    assert {i for edge in edges for i in edge} == set(ids.tolist())
    pairs = (block == 0).sum() * (block == block.max()).sum()
    assert peak < 8 * pairs


@pytest.mark.parametrize("clustered", [True, False])
def test_vectors_in_many_blocks(spark, monkeypatch, clustered):
    monkeypatch.setattr(near_vectors, "BLOCK", 8)
    draw = np.random.default_rng(7)
    if clustered:
        vectors = np.eye(8)[np.arange(280) % 7] + draw.normal(size=(280, 8)) * 0.2
    else:
        # Two of each, far from all others, so the tree has a single leaf.
        vectors = np.repeat(draw.normal(size=(140, 64)), 2, axis=0) + draw.normal(size=(280, 64)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.95)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(unit))
    for _ in unit:
        least = np.where(linked, least, len(unit)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(least[i])) for i in range(len(unit))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_vectors_of_an_empty_table(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_longest_fitting_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", None, "block")]
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "a.example.net/en/x", "block"),
        "http://b.example.net/en/x#f": ("b.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "http://site.org/": ("site.org", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, rules string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(judged) == 2 * len(urls)
    assert {r.page_id: tuple(r[1:]) for r in judged} == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
