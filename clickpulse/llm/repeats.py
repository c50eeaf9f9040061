"""Removal of passages that documents repeat from others, by seed and extend.

Of every ``words`` consecutive words of a document, the run of ``SEED`` words
with the least hash is the seed.  Equal passages have equal seeds, so only
places whose seed also stands in another document are looked at further.  There
the match is extended both ways as far as the seed reaches, which is over all
windows that it is the seed of: first whole reaches are compared, which settles
nearly all copies at once, and then, for seeds that stand in different
surroundings, every single window.  The repeats found are joined to maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.frames import spread_join, stored

SEED = 16


def rightmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of every ``width`` values in a row, the last one on ties."""
    at = np.arange(len(values))

    def least(at: np.ndarray, step: int) -> np.ndarray:
        left, right = at[: max(0, len(at) - step)], at[step:]
        return np.where(values[right] <= values[left], right, left)

    done = 1
    while 2 * done <= width:
        at = least(at, done)
        done *= 2
    return least(at, width - done) if width > done else at


class Windows:
    """All windows of ``size`` words in a few texts, with their seeds and hashes.

    ``start`` and ``row`` tell each window's first word (counted over all
    texts) and its text, and ``offsets`` each text's first word.
    """

    def __init__(self, texts: pa.Array, size: int):
        words, self.offsets = text.word_hashes(texts, lower=False)
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        self.size = size
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.row)) + (self.offsets[:-1] - np.cumsum(counts) + counts)[self.row]
        table = text.table_size(len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * text.powers(text.BASE, table)[: len(words)], out=self.sums[1:])
        self.scale = text.powers(text.BASE_INVERSE, table)
        seed = min(SEED, size)
        places = np.arange(max(0, len(words) - seed + 1))
        self.seeds = self.hashes(places, places + seed)
        self.seed = rightmost_least(self.seeds, size - seed + 1)[self.start] if len(self.start) else self.start

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words of each span."""
        return text.mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])

    def reaches(self) -> dict[str, np.ndarray]:
        """One row for each seed's place: its text, the first window, their number and the hashes."""
        new = np.ones(len(self.start), bool)
        new[1:] = (self.seed[1:] != self.seed[:-1]) | (self.row[1:] != self.row[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(new)))
        start = self.start[first]
        return {
            "row": self.row[first],
            "at": start - self.offsets[self.row[first]],
            "windows": count,
            "seed": self.seeds[self.seed[first]].view(np.int64),
            "reach": self.hashes(start, start + count - 1 + self.size).view(np.int64),
        }


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents told apart by doc_id and, should an id come twice, by their text."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("code", F.xxhash64("text"))


def _reaches(documents: DataFrame, words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                found = Windows(part.column("text"), words).reaches()
                row = pa.array(found.pop("row"))
                yield pa.record_batch({c: part.column(c).take(row) for c in ("doc_id", "code")} | {c: pa.array(v) for c, v in found.items()})

    return documents.mapInArrow(find, "doc_id long, code long, at long, windows long, seed long, reach long")


def _windows(documents: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """Every window at the given places, which name a document and a seed's first window."""
    listed = places.groupBy("doc_id", "code").agg(F.collect_list(F.struct("at", "windows")).alias("places"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                all_windows = Windows(part.column("text"), words)
                wanted = part.column("places")
                row = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
                flat = wanted.flatten()
                at, count = (flat.field(c).to_numpy() for c in ("at", "windows"))
                row = np.repeat(row, count)
                at = np.repeat(at, count) + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = at + all_windows.offsets[row]
                seed = all_windows.seed[np.searchsorted(all_windows.start, start)]
                yield pa.record_batch(
                    {c: part.column(c).take(pa.array(row)) for c in ("doc_id", "code")}
                    | {"at": at, "seed": all_windows.seeds[seed].view(np.int64), "window": all_windows.hashes(start, start + words).view(np.int64)}
                )

    return documents.join(listed, ["doc_id", "code"]).mapInArrow(find, "doc_id long, code long, at long, seed long, window long")


def repeated_spans(documents: DataFrame, words: int = 50) -> DataFrame:
    """Where documents repeat ``words`` or more consecutive words of one with a smaller doc_id.

    Needs ``doc_id`` and ``text``.  Words are runs of anything but white space,
    compared as they are.  A document without an id is compared with none.
    Returns doc_id, code (a hash of the text) and spans: from and to in words,
    to not included.  Spans of a document may overlap.
    """
    documents = _keyed(documents.filter("doc_id is not null"))
    reaches = stored(_reaches(documents, words))
    shared = (
        reaches.groupBy("seed")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("reach") < F.max("reach")).alias("varied"))
        .filter("low < high")
        .select("seed", "varied")
    )
    shared = stored(spread_join(reaches, shared, ["seed"], "inner"))
    first = shared.groupBy("seed", "reach").agg(F.min("doc_id").alias("first"))
    shared = stored(spread_join(shared, first, ["seed", "reach"], "inner"))
    whole = shared.filter("doc_id > first").select("doc_id", "code", F.col("at").alias("from"), (F.col("at") + F.col("windows") - 1 + words).alias("to"))
    windows = stored(_windows(documents, shared.filter("doc_id = first and varied"), words))
    first = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    single = (
        spread_join(windows, first.drop("last"), ["seed", "window"], "inner")
        .filter("doc_id > first")
        .select("doc_id", "code", F.col("at").alias("from"), (F.col("at") + words).alias("to"))
    )
    return whole.union(single).groupBy("doc_id", "code").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def without_repeats(documents: DataFrame, words: int = 50) -> DataFrame:
    """Removes passages of ``words`` or more words that a document with a smaller doc_id has too.

    All documents are judged as they come in, so a passage stays only in the
    first document that has it.  A null text has no words.

    Returns one row per document: doc_id, text (the words kept, joined by one
    space), n_words, n_removed, and removed: the maximal repeats, as spans of
    words from and to, to not included.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text", 1 << 22):
                out = []
                for doc_id, body, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                    kept = all_words = (body or "").encode().split()
                    removed: list[dict] = []
                    for span in sorted(spans or [], key=lambda s: s["from"]):
                        if removed and span["from"] <= removed[-1]["to"]:
                            removed[-1]["to"] = max(removed[-1]["to"], span["to"])
                        else:
                            removed.append(span)
                    if removed:
                        edges = [0, *(e for s in removed for e in (s["from"], s["to"])), len(all_words)]
                        kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in all_words[a:b]]
                    out.append((doc_id, b" ".join(kept).decode(), len(all_words), len(all_words) - len(kept), removed))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), SCHEMA, strict=True)], SCHEMA)

    SPAN = pa.struct({"from": pa.int64(), "to": pa.int64()})
    SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64(), "removed": pa.list_(SPAN)})
    return (
        _keyed(documents)
        .join(repeated_spans(documents, words), ["doc_id", "code"], "left")
        .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long, removed array<struct<from: long, to: long>>")
    )
