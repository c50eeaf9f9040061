"""Quality selection by importance resampling.

Two generative models of hashed tokens and token pairs are counted, one over
example texts of the wanted quality and one over all texts.  A document's
log weight is the log of its probability under the first over that under the
second, scaled down for long texts.  Adding Gumbel noise to the log weights and taking the k largest
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.frames import saved
from clickpulse.llm.grams import BUCKET_BITS, gram_buckets

# Most example texts that the target model is fitted on, about.
MAX_EXAMPLES = 20_000
# Documents at least this likely under the target model, relative to all text, set the number drawn.
LEAST_WEIGHT = 1e-3
# Occurrences added to both the expected and the found count of a bucket, so that rare tokens say little.
PRIOR = 100.0
# Tokens and pairs of one text depend on each other: a longer text says as much as this many.
SPEAKING = 200
# Most keys that are brought together to find the one at the boundary.
FEW = 10_000


def log_ratios(documents: DataFrame, examples: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in example texts over its share in all texts.

    ``examples`` has the doc_id of texts of the wanted quality; if there are
    more than ``MAX_EXAMPLES``, about that many are taken by a hash of the id.
    """
    examples = examples.select("doc_id").dropna().distinct()
    share = min(1.0, MAX_EXAMPLES / max(1, examples.count()))
    chosen = examples.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("example", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, wanted = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part in text.steps(batch, "text"):
                buckets, offsets = gram_buckets(part.column("text"))
                example = np.repeat(part.column("example").is_valid().to_numpy(zero_copy_only=False), np.diff(offsets))
                every += np.bincount(buckets, minlength=len(every))
                wanted += np.bincount(buckets[example], minlength=len(every))
        seen = np.flatnonzero(every)
        yield pa.record_batch({"bucket": seen, "every": every[seen], "wanted": wanted[seen]})

    rows = (
        marked.mapInArrow(count, "bucket long, every long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("every"), F.sum("wanted"))
        .collect()
    )
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, every, wanted in rows:
        counts[:, bucket] = every, wanted
    if not counts[1].any():
        return np.zeros(1 << BUCKET_BITS)
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    return np.log((counts[1] + PRIOR) / (expected + PRIOR))


def weigh(part: pa.RecordBatch, ratios: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log weight and its key, the log weight with Gumbel noise; texts without tokens get -inf."""
    buckets, offsets = gram_buckets(part.column("text"))
    weights = text.per_text(np.add, ratios[buckets], offsets, -np.inf)
    weights *= np.minimum(1, SPEAKING / np.maximum(1, np.diff(offsets)))
    ids = part.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy().astype(np.uint64)
    drawn = (text.mix(text.mix(ids) + np.uint64(seed)) >> np.uint64(12)).astype(float) + 0.5
    return weights, weights - np.log(-np.log(drawn / 2.0**52))


def boundary(keys: DataFrame, count: int) -> float:
    """The ``count``-th largest key, found by counting keys in ever narrower bins."""
    if not count:
        return math.inf
    low, high, size = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    while size > FEW and high > low:
        width = (high - low) / 1000
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(999))
        inside = keys.filter(F.col("key").between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*"), F.min("key"), F.max("key")).collect()
        for _, size, low, high in sorted(bins, reverse=True):
            if count <= size:
                break
            count -= size
    rows = keys.filter(F.col("key").between(low, high)).select("key").orderBy(F.desc("key")).limit(FEW).collect() if high > low else []
    return rows[count - 1][0] if rows else low


def quality_weights(documents: DataFrame, examples: DataFrame, share: float | None = None, seed: int = 7) -> DataFrame:
    """Weighs every document and draws the best by importance resampling.

    ``documents`` needs doc_id and text, ``examples`` the doc_id of documents
    known to be good.  Draws ``share`` of the documents that have tokens, or,
    without it, as many as have a weight of at least ``LEAST_WEIGHT``.

    Returns one row per document: doc_id, log_weight, key and selected.  Texts
    without tokens, null ones included, have null numbers and are never
    selected.  Equal keys at the boundary are all selected.  Without examples
    all weights are equal.
    """
    _, scored, limit = fitted(documents, examples, share, seed)
    finite = F.col("key").isNotNull()
    return scored.select("doc_id", "log_weight", "key", (finite & (F.coalesce("key", F.lit(0.0)) >= limit)).alias("selected"))


def fitted(documents: DataFrame, examples: DataFrame, share: float | None, seed: int) -> tuple[np.ndarray, DataFrame, float]:
    """The bucket ratios, every document's weight and key, and the least key that is selected."""
    ratios = log_ratios(documents, examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                weights, keys = weigh(part, ratios, seed)
                empty = np.isinf(weights)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "log_weight": pa.array(weights, mask=empty),
                        "key": pa.array(keys, mask=empty),
                    }
                )

    scored = saved(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            score, "doc_id long, log_weight double, key double"
        )
    )
    if share is None:
        count = scored.filter(F.col("log_weight") >= math.log(LEAST_WEIGHT)).count()
    else:
        count = round(share * scored.filter("key is not null").count())
    return ratios, scored, boundary(scored.filter("key is not null"), count)


def select_quality(documents: DataFrame, examples: DataFrame, share: float | None = None, seed: int = 7) -> DataFrame:
    """The documents that :func:`quality_weights` selects, with all their columns."""
    ratios, _, limit = fitted(documents, examples, share, seed)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                yield part.filter(pa.array(weigh(part, ratios, seed)[1] >= limit))

    return documents.mapInArrow(keep, documents.schema)
