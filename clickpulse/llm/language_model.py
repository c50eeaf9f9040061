"""Log probabilities of texts under a language model learned from the corpus.

The model joins two views of a word.  A small causal self-attention model of
subwords, trained on all texts, gives every word a chance from what stands
before it.  It learns in rounds: tasks train copies of it on their own texts,
and the mean of the copies starts the next round.  The counts of all words in the corpus give it a chance
of its own.  A word's probability is a fixed mixture of both.

For comparison each text also gets the score of a plain word-count model.
Words are compared with A to Z in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.attention import CLASSES, Attention, blocks
from clickpulse.llm.frames import saved
from clickpulse.llm.subwords import subwords

# Rounds of training; every text is learned from in one of them at least, at a rate that falls from round to round.
ROUNDS, RATE = 8, 0.01
# Subwords to learn from at least; the texts of a small corpus are gone through several times.
LEAST_LEARNED = 3_000_000
# A word is sent to all tasks when it makes up at least one in so many words, so there are no more of them.
# The counts of all other words are joined to the texts that hold them.
COMMON = 1_000_000
# Share of the corpus counts in a word's probability, and what the plain model adds to each count.
COUNTS_SHARE, ADDED = 0.15, 0.1
# Distinct words a task holds while counting.
HELD_WORDS = 2_000_000
# Classes of the text's end and of subwords without a class of their own.
END, RARE = 1, 0


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, as a hash, occurs in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

        def out() -> pa.RecordBatch:
            words, counts = summed()
            return pa.record_batch({"word": words.view(np.int64), "n": counts})

        for batch in batches:
            for part in text.steps(batch, "text"):
                held.append(np.unique(text.word_hashes(part.column("text"))[0], return_counts=True))
                if sum(len(w) for w, _ in held) > HELD_WORDS:
                    held = [summed()]
                    if len(held[0][0]) > HELD_WORDS // 2:
                        yield out()
                        held = []
        if held:
            yield out()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encoded(texts: DataFrame, tokenizer: str) -> DataFrame:
    """The subword ids of all texts in compressed parts, dealt over the rounds of training."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for part in text.steps(batch, "text", text.STEP_BYTES // ROUNDS):
                ids, offsets = subwords(tokenizer).encode(pc.ascii_lower(part.column("text")))
                row = {"turn": turn % ROUNDS, "n": len(ids), "texts": part.num_rows}
                row["ids"] = pa.compress(ids.astype(np.uint32).tobytes(), "zstd", asbytes=True)
                row["sizes"] = pa.compress(np.diff(offsets).astype(np.int64).tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pylist([row])
                turn += 1

    return texts.select("text").mapInArrow(encode, "turn long, n long, texts long, ids binary, sizes binary")


def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and offsets in each part of :func:`encoded`."""
    for batch in batches:
        for i in range(batch.num_rows):
            n, texts, ids, sizes = (batch.column(c)[i].as_py() for c in ("n", "texts", "ids", "sizes"))
            sizes = np.frombuffer(pa.decompress(sizes, 8 * texts, "zstd"), np.int64)
            yield np.frombuffer(pa.decompress(ids, 4 * n, "zstd"), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def subword_counts(parts: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` subwords occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for ids, _ in decoded(batches):
            sums += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"id": seen, "n": sums[seen]})

    found = parts.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return out


def averaged(copies: Iterable[dict]) -> tuple[int, np.ndarray]:
    """The mean weights of copies of the model, each counted by what it has learned from."""
    seen, total = 0, np.zeros(1)
    for copy in copies:
        seen += copy["seen"]
        total = total + copy["seen"] * np.frombuffer(copy["weights"], np.float32).astype(np.float64)
    return seen, total / max(1, seen)


class Model:
    """The attention model with its subword classes."""

    def __init__(self, tokenizer: str, counts: np.ndarray) -> None:
        self.tokenizer = tokenizer
        common = np.argsort(-counts, kind="stable")[: CLASSES - 2]
        self.classes = np.full(len(counts), RARE)
        self.classes[common] = np.arange(2, CLASSES)
        rare = np.where(self.classes == RARE, counts + 0.5, 0)
        # The chance of a subword within its class.
        self.within = np.where(self.classes == RARE, np.log10(np.maximum(rare, 0.5) / rare.sum()), 0).astype(np.float32)
        self.attention = Attention()

    def learn(self, parts: DataFrame, subwords_there: int) -> None:
        """Trains the attention model on all ``parts`` of :func:`encoded`, inside tasks."""
        passes = math.ceil(LEAST_LEARNED / max(1, subwords_there))
        repeats = math.ceil(passes / ROUNDS)
        # Copies are first added up in so many tasks, so that few sums reach the driver.
        adders = math.isqrt(parts.rdd.getNumPartitions()) + 1
        for turn in range(ROUNDS if subwords_there else 0):
            rate = RATE * (1 - turn / ROUNDS)

            def train(batches: Iterator[pa.RecordBatch], rate: float = rate) -> Iterator[pa.RecordBatch]:
                own = Attention()
                own.flat[:] = self.attention.flat
                read = (blocks(*self.with_ends(*part)) for part in decoded(batches))
                seen = own.train((part for part in read for _ in range(repeats)), rate)
                if seen:
                    yield pa.RecordBatch.from_pylist([{"seen": seen, "weights": own.flat.tobytes()}])

            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                seen, mean = averaged(row for batch in batches for row in batch.to_pylist())
                if seen:
                    yield pa.RecordBatch.from_pylist([{"seen": seen, "weights": mean.astype(np.float32).tobytes()}])

            now = parts.filter(F.pmod(F.lit(turn) - F.col("turn"), F.lit(ROUNDS)) < passes)
            copies = now.mapInArrow(train, "seen long, weights binary").repartition(adders).mapInArrow(add, "seen long, weights binary")
            self.attention.flat[:] = averaged(row.asDict() for row in copies.collect())[1]

    def with_ends(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of the subwords with an end after each text, and the new offsets."""
        return np.insert(self.classes[ids], offsets[1:], END), offsets + np.arange(len(offsets))

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log10 chances of all words in order, and of each text's end.

        White space counts with the word after it, or with the end.
        """
        ids, offsets, begins = subwords(self.tokenizer).located(texts)
        classes, places = self.with_ends(ids, offsets)
        chances = np.log10(self.attention.chances(blocks(classes, places)).astype(np.float64) + 1e-30)
        last = np.zeros(len(classes), bool)
        last[places[1:] - 1] = True
        own, ends = chances[~last] + self.within[ids], chances[last]
        data, bytes_at = text.utf8(texts)
        starts, stops = text.runs(~text.IS_SPACE[data], bytes_at)
        text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
        word = np.searchsorted(stops, begins, side="right")
        closing = word >= np.searchsorted(starts, bytes_at[1:])[text_of]
        ends += np.bincount(text_of[closing], own[closing], minlength=len(texts))
        return np.bincount(word[~closing], own[~closing], minlength=len(starts)), ends


def text_scores(documents: DataFrame, training: DataFrame, tokenizer: str) -> DataFrame:
    """Scores whole texts under models learned from ``training``.

    ``documents`` and ``training`` need doc_id and text; a null text counts as
    empty.  ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.

    Returns one row per document: doc_id, n_tokens (words and one end),
    n_known (those that occur in training), train_tokens (all there),
    base_score (log10 probability under word counts with 0.1 added to each)
    and score (log10 probability under the model).
    """
    training = training.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = saved(word_counts(training))
    texts = training.count()
    parts = saved(encoded(training, tokenizer))
    seen = subword_counts(parts, len(subwords(tokenizer).lengths))
    model = Model(tokenizer, seen)
    model.learn(parts, int(seen.sum()))

    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = words + texts
    whole = tokens + ADDED * (distinct + (texts > 0) + 1)
    common = counts.filter(F.col("n") * COMMON >= words).toArrow()
    hashes, seen = (common.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(hashes.view(np.uint64))
    hashes = np.append(hashes.view(np.uint64)[order], np.uint64(2**64 - 1))
    seen = np.append(seen[order], 0)
    end_score = math.log10((texts + ADDED) / whole)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text.steps(batch, "text"):
                lower = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
                found, offsets = text.word_hashes(lower)
                place = np.searchsorted(hashes[:-1], found)
                count = np.where(hashes[place] == found, seen[place], 0)
                known = count > 0
                base = np.log10((count + ADDED) / whole)
                of = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                own, ends = model.word_scores(lower)
                mixed = np.log10((1 - COUNTS_SHARE) * 10.0**own + COUNTS_SHARE * count / max(1, tokens) + 1e-300)
                mixed = np.maximum(mixed, own + math.log10(1 - COUNTS_SHARE))
                rare = np.flatnonzero(~known)
                waiting = pa.StructArray.from_arrays([pa.array(found[rare].view(np.int64)), pa.array(own[rare])], ["word", "own"])
                yield pa.record_batch(
                    {
                        "row": row + np.arange(part.num_rows),
                        "doc_id": part.column("doc_id"),
                        "n_tokens": np.diff(offsets) + 1,
                        "n_known": np.bincount(of, known, part.num_rows).astype(np.int64) + (texts > 0),
                        "base_score": np.bincount(of, np.where(known, base, 0), part.num_rows) + end_score,
                        "score": np.bincount(of, np.where(known, mixed, 0), part.num_rows) + ends,
                        "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets).astype(np.int32)), waiting),
                    }
                )
                row += part.num_rows

    scored = saved(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            score,
            "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, own: double>>",
        )
    )
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    counted = F.coalesce("n", F.lit(0)) * (COUNTS_SHARE / max(1, tokens))
    mixed = F.log10((1 - COUNTS_SHARE) * F.pow(F.lit(10.0), "own") + counted + 1e-300)
    rest = rare.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + ADDED) / whole)).alias("rest"),
        F.sum(F.greatest(mixed, F.col("own") + math.log10(1 - COUNTS_SHARE))).alias("mixed"),
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score"),
    )
