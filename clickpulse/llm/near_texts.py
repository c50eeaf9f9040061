"""Near-duplicate texts by MinHash.

Two texts are near duplicates when the sets of their distinct word n-grams
have at least a given Jaccard similarity.  The job runs in four steps:

1. Each text gets 256 minima of universal hashes over its set.  Texts with
   equal sets are linked to the least of them and go on as one.
2. The minima are cut into bands.  Texts that agree in a band are tied to the
   least text of that band; connected components of these ties are the groups
   in which near duplicates can lie.
3. Within a group every pair is compared in blocks of bounded size, first by
   the minima and then by the full sets.  A pair already connected is skipped,
   so a block gives at most one link per text, however alike its texts are.
4. Connected components of the confirmed links are the result.

A pair that reaches the similarity shares no band with a chance of at most
1 in 10,000; :func:`band_rows` picks the bands for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.components import components
from clickpulse.llm.frames import batch_rows, groups, saved

MINIMA = 256
MISS = 1e-4
# A pair is compared in full when its share of equal minima is at most this
# much below the wanted similarity: over four standard deviations.
MARGIN = 0.1
# n-grams that one block of a group holds on average.
BLOCK_SHINGLES = 1_000_000


def band_rows(percent: int) -> int:
    """The most minima per band with which a pair at the similarity is still found."""
    share = percent / 100
    return max(
        (r for r in range(1, 17) if (1 - share**r) ** (MINIMA // r) <= MISS), default=1
    )


def minima(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's least value under every hash, one row per text."""
    factors, shifts = text.constants(MINIMA, 3) | np.uint64(1), text.constants(MINIMA, 4)
    out = np.empty((len(offsets) - 1, MINIMA), np.uint64)
    hashed = np.empty_like(shingles)
    for k in range(MINIMA):
        np.multiply(shingles, factors[k], out=hashed)
        hashed += shifts[k]
        out[:, k] = text.per_text(np.minimum, hashed, offsets, 0)
    return out >> np.uint64(32)


def bands(values: np.ndarray, rows: int) -> np.ndarray:
    """One key per text and band; keys of different bands never mean the same."""
    count = MINIMA // rows
    keys = np.tile(text.constants(count, 5), (len(values), 1))
    for i in range(rows):
        keys = text.mix(keys * np.uint64(text.BASE) + values[:, i : count * rows : rows])
    return keys


def sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, two sums that identify the set, band keys and minima."""
    rows = band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, offsets = text.shingle_hashes(*text.word_hashes(part.column("text")), words)
                values = minima(hashes, offsets)
                keys = bands(values, rows)
                sums = [
                    text.per_text(np.add, text.mix(hashes ^ salt), offsets, 0).view(np.int64)
                    for salt in text.constants(2, 6)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(np.diff(offsets)),
                        "sum_1": pa.array(sums[0]),
                        "sum_2": pa.array(sums[1]),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel().view(np.int64)
                        ),
                        "minima": pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary()),
                    }
                )

    return documents.mapInArrow(
        sketch,
        "doc_id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>, minima binary",
    )


def block_links(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all near duplicates of one pair of blocks, and no others.

    Yields at most one link fewer than there are texts.
    """
    ids = group.column("doc_id").to_numpy()
    sizes = group.column("n_shingles").to_numpy()
    side = group.column("part").to_numpy()
    signs = np.frombuffer(b"".join(group.column("minima").to_pylist()), np.uint8).reshape(-1, MINIMA)
    every = np.frombuffer(b"".join(group.column("shingles").to_pylist()), np.uint64)
    names, every = np.unique(every, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(names), bool)
    root = np.arange(len(ids))
    two = group.column("low")[0].as_py() != group.column("high")[0].as_py()
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        smaller, larger = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        fits = (root[rest] != root[i]) & (100 * smaller >= percent * larger)
        if two:
            fits &= side[rest] != side[i]
        rest = rest[fits]
        rest = rest[(signs[rest] == signs[i]).mean(axis=1) >= percent / 100 - MARGIN]
        if not len(rest):
            continue
        own = every[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in rest:
            if root[j] == root[i]:
                continue
            both = int(np.count_nonzero(marked[every[starts[j] : starts[j + 1]]]))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                root[root == root[j]] = root[i]
                yield int(ids[i]), int(ids[j])
        marked[own] = False


def confirmed_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between near duplicates of one group, checked on the full sets.

    ``members`` has doc_id, n_shingles, minima and cluster.  A group with many
    n-grams is dealt into parts, and each pair of parts is compared in one go,
    so a task holds two parts at most.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    dealt = members.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    texts = documents.join(dealt.hint("shuffle_hash"), "doc_id")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, offsets = text.shingle_hashes(*text.word_hashes(part.column("text")), words)
                sets = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                kept = part.select(["doc_id", "n_shingles", "minima", "cluster", "parts", "part"])
                yield kept.append_column("shingles", pa.array(sets, pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["cluster", "low", "high"]):
            found = list(block_links(group, percent))
            if found:
                a, b = zip(*found, strict=True)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        texts.mapInArrow(
            to_sets,
            "doc_id long, n_shingles long, minima binary, cluster long, parts long, part long, shingles binary",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("other", "parts")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high", "doc_id")
        .mapInArrow(compare, "a long, b long")
    )


def near_text_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts that are connected by near-duplicate links.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``; other columns
    are ignored.  Two texts are linked when ``100 * shared >= percent * union``
    over their sets of distinct ``words``-word runs, A to Z in either case.  A
    text with fewer words has its whole sequence as its only run.

    Returns one row per document: doc_id, n_shingles (set size), component_id
    (the least doc_id reachable by links, itself included) and kept (doc_id
    equals component_id).  Null, empty and blank texts have size 0, link with
    nothing and are kept.  Rows without a doc_id come back with a null
    component_id and are kept.  Rows that repeat a doc_id count as one node and
    each come back once.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with batch_rows(spark, 1000):
        every = saved(sketches(documents, words, percent))
        filled = every.filter("n_shingles > 0 and doc_id is not null")
        same = ["n_shingles", "sum_1", "sum_2"]
        first = filled.groupBy(same).agg(F.min("doc_id").alias("first"))
        copies = filled.join(first, same).filter("doc_id != first").select("doc_id", "first")
        single = filled.dropDuplicates(["doc_id"]).join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        keys = single.select("doc_id", F.explode("bands").alias("band"))
        least = keys.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
        ties = keys.join(least, "band").select("doc_id", "first")
        clusters = components(ties)
        clusters = clusters.union(clusters.select(F.col("component").alias("id"), "component").distinct())
        members = single.select("doc_id", "n_shingles", "minima").join(
            clusters.toDF("doc_id", "cluster"), "doc_id"
        )
        links = saved(confirmed_links(documents.dropna(subset=["doc_id"]), members, words, percent))
        found = components(links.union(copies)).toDF("doc_id", "component")
    component = F.coalesce("component", "doc_id")
    return every.join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
