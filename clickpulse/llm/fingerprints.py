"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a hash.  Of every ``WINDOW`` consecutive
hashes the least is kept, the rightmost one on ties, together with its place.
Two texts that share any ``GRAM + WINDOW - 1`` characters in a row therefore
share a kept hash, and its places tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text

GRAM = 16
WINDOW = 32
# Low bits that hold a hash's place while minima are sought; the rest is the hash.
PLACE_BITS = 24
SLOTS = 192


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and each text's offsets."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def winnow(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes (40 bits), their places and each text's offsets in both.

    A text shorter than a window keeps the least of its hashes, one shorter
    than a run counts as one run, and an empty text keeps none.
    """
    codes, offsets = code_points(texts)
    lengths = np.diff(offsets)
    size = text.table_size(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(
        text.mix(codes + np.uint64(1)) * text.powers(text.BASE, size)[: len(codes)], out=sums[1:]
    )
    starts = np.arange(len(codes))
    row = np.repeat(np.arange(len(texts)), lengths)
    ends = np.minimum(starts + GRAM, offsets[1:][row])
    hashes = text.mix((sums[ends] - sums[:-1]) * text.powers(text.BASE_INVERSE, size)[: len(codes)])
    place = starts - offsets[row]
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = (hashes & ~low) | (low - (place.astype(np.uint64) & low))
    grams = np.maximum(lengths - GRAM + 1, np.minimum(lengths, 1))
    least = keys.copy()
    step = 1
    while step < WINDOW:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    whole = place <= (grams - WINDOW)[row]
    short = np.flatnonzero((grams > 0) & (grams < WINDOW))
    if len(short):
        bounds = np.stack([offsets[short], offsets[short] + grams[short]], axis=1).ravel()
        padded = np.append(keys, np.uint64(0))
        least[offsets[short]] = np.minimum.reduceat(padded, bounds)[::2]
        whole[offsets[short]] = True
    at = np.flatnonzero(whole)
    fresh = np.ones(len(at), bool)
    fresh[1:] = (least[at[1:]] != least[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
    at = at[fresh]
    kept = least[at]
    inside = (low - (kept & low)).astype(np.int64)
    return kept >> np.uint64(PLACE_BITS), inside, np.searchsorted(at, offsets)


def fingerprints(documents: DataFrame) -> DataFrame:
    """The winnowed hashes of each text and their places, counted in characters from 0.

    Needs ``doc_id`` and ``text``; a null text counts as empty and has none.
    Returns one row per input row: doc_id, hashes and places.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, places, offsets = winnow([t or "" for t in part.column("text").to_pylist()])
                offsets = pa.array(offsets.astype(np.int32))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "hashes": pa.ListArray.from_arrays(offsets, hashes.astype(np.int64)),
                        "places": pa.ListArray.from_arrays(offsets, places),
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        kept, "doc_id long, hashes array<long>, places array<long>"
    )


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared over all distinct hashes of each pair of fingerprints; two empty ones are equal."""
    sets = []
    for hashes, offsets in (a, b):
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
        sets.append(np.unique((row << np.uint64(40)) | hashes))
    both, first, second = (
        np.bincount((x >> np.uint64(40)).astype(np.int64), minlength=len(a[1]) - 1)
        for x in (np.intersect1d(*sets, assume_unique=True), *sets)
    )
    every = first + second - both
    return np.where(every > 0, both / np.maximum(every, 1), 1.0)


def dealt_in_order(documents: DataFrame) -> DataFrame:
    """Deals documents into slots of neighbouring ids, highest first within a slot.

    Each slot also gets, marked ``guest``, the document that follows its last
    one in descending order of doc_id, so that every document meets its
    successor.  The successor of the lowest is the highest.
    """
    ids = documents.select("doc_id").dropna()
    bounds = sorted(set(ids.approxQuantile("doc_id", [i / SLOTS for i in range(1, SLOTS)], 0.001)))
    slot = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    tops = ids.groupBy(slot.alias("slot")).agg(F.max("doc_id").alias("top")).orderBy("slot").collect()
    follows: dict[int, list[int]] = {}
    for here, lower in zip(tops, [tops[-1], *tops[:-1]] if tops else [], strict=True):
        follows.setdefault(lower.top, []).append(here.slot)
    guest_of = F.lit(None).cast("array<int>")
    for top, slots in follows.items():
        guest_of = F.when(F.col("doc_id") == top, F.array(*map(F.lit, slots))).otherwise(guest_of)
    places = F.concat(
        F.array(F.struct(slot.cast("int").alias("slot"), F.lit(False).alias("guest"))),
        F.transform(
            F.coalesce(guest_of, F.array().cast("array<int>")),
            lambda s: F.struct(s.alias("slot"), F.lit(True).alias("guest")),
        ),
    )
    return (
        documents.dropna(subset=["doc_id"])
        .select("doc_id", "text", F.explode(places).alias("at"))
        .select("doc_id", "text", "at.slot", "at.guest")
        .repartition("slot")
        .sortWithinPartitions("slot", "guest", F.desc("doc_id"))
    )


def edit_report(documents: DataFrame) -> DataFrame:
    """Compares every document's fingerprint with an edited copy's and with the next one's.

    The edited copy has the last half of its characters (rounded down)
    replaced by as many from the start of the next document's text, or all of
    it if that is shorter; documents follow one another by descending doc_id,
    and the highest follows the lowest.  A null text counts as empty; rows
    without a doc_id have no place in the order and are left out.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  A fingerprint is written as eight hex digits
    per kept hash, in order of place.
    """

    def written(hashes: np.ndarray, offsets: np.ndarray) -> list[str]:
        digits = (hashes >> np.uint64(8)).astype(">u4").tobytes().hex()
        return [digits[8 * a : 8 * b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in rows.column("text").to_pylist()]
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts[:-1], texts[1:], strict=True)]
        hashes, _, offsets = winnow(texts)
        own = (hashes[: offsets[-2]], offsets[:-1])
        after = (hashes[offsets[1] :], offsets[1:] - offsets[1])
        new_hashes, _, new_offsets = winnow(edited)
        out = pa.record_batch(
            {
                "doc_id": rows.column("doc_id")[:-1],
                "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": written(*own),
                "edited_fingerprint": written(new_hashes, new_offsets),
                "near_edited": likeness(own, (new_hashes, new_offsets)),
                "near_next": likeness(own, after),
            }
        )
        return out.filter(pa.array(~rows.column("guest").to_numpy(zero_copy_only=False)[:-1]))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part in text.steps(batch, "text"):
                rows = part if before is None else pa.concat_batches([before, part])
                if rows.num_rows > 1:
                    yield compare(rows)
                before = rows.slice(rows.num_rows - 1)

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return dealt_in_order(documents).mapInArrow(
        stream,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
