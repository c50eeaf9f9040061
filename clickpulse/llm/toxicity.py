"""Toxicity scores that see through disguised words.

Words written with look-alike signs (``1d10t``), with separators or spaces
between their letters (``i.d.i o t``) or with repeated letters are treated as
the output of a noisy channel.  Each such span is a lattice of possible
letters, and the Viterbi algorithm finds its most likely reading under a
character language model.  The restored words are then scored together with
the plain ones by a logistic model over words and word beginnings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.frames import saved, stored
from clickpulse.sources.tables import broadcast_if_small

# A word or beginning must occur in so many toxic texts, and so much more often there, to be a feature.
LEAST_TOXIC, LEAST_ODDS, MAX_FEATURES = 5, 4.0, 20_000
BEGINNINGS = (4, 5, 6)
# How strongly the squares of the weights are held down, against the loss summed over all texts.
RIDGE = 0.02

# Letters that a sign may stand for.
LOOKS = dict(pair.split("=") for pair in "0=o 1=il 3=e 4=a 5=s 7=t 8=b 9=g @=a $=s !=il |=il +=t €=e".split())
SEPARATORS = " .-_*~'"
# What it costs to read a sign as a letter, and to drop a third or a second letter of a kind.
LOOK_COST, REPEAT_COST, DOUBLE_COST = 1.0, 0.0, 4.0
# Characters that are decoded at once; longer spans are read in parts that share so many.
PART, SHARED = 2000, 100
# Spans up to this length are remembered with what they mean.
SHORT_SPAN = 60

# Codes of the character model: 0 outside words, 1 to 26 for a to z, 27 for other letters.
LETTER = np.zeros(256, np.int64)
LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
LETTER[128:] = 27
SIGN = np.zeros(256, bool)
SIGN[[ord(c) for c in "0134578@$!|+9" + SEPARATORS if ord(c) < 128 and c != " "]] = True


def feature_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their beginnings, and the text each belongs to."""
    starts, ends = text.runs(LETTER[data] > 0, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    hashes, rows = [text.span_hashes(data, starts, ends)], [row]
    for size in BEGINNINGS:
        longer = ends - starts >= size
        hashes.append(text.span_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size))
        rows.append(row[longer])
    return np.concatenate(hashes), np.concatenate(rows)


def disguised(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """Spans of lower-case text that may hide a word, with the text each belongs to."""
    starts, ends = text.runs(~text.IS_SPACE[data], offsets)
    if not len(starts):
        return
    letter = LETTER[data] > 0
    odd = np.zeros(len(data) + 1, bool)
    odd[1:-1] |= SIGN[data[:-1]] & letter[1:]
    odd[2:-1] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    sums = np.concatenate([[0], np.cumsum(odd[:-1])])
    suspect = sums[ends] > sums[starts]
    single = (ends - starts == 1) & (letter[starts] | SIGN[data[starts]])
    raw = data.tobytes()
    for i in np.flatnonzero(suspect):
        yield int(np.searchsorted(offsets, starts[i], side="right") - 1), raw[starts[i] : ends[i]].decode("utf-8", "replace")
    firsts, lasts = text.runs(single, np.unique(np.searchsorted(starts, offsets)))
    for a, b in zip(firsts, lasts, strict=True):
        if b - a >= 3:
            row = int(np.searchsorted(offsets, starts[a], side="right") - 1)
            yield row, raw[starts[a] : ends[b - 1]].decode("utf-8", "replace")


class Decoder:
    """Reads disguised words under a character model of the log chance of a letter after two others."""

    def __init__(self, chances: np.ndarray) -> None:
        # Plain lists: a single value is read far faster from them.
        self.chances = chances.tolist()
        self.remembered = lru_cache(maxsize=200_000)(self.restore)

    def read(self, span: str) -> str:
        """The plain words behind a span of any length.

        A long span is read in parts.  Neighbouring parts overlap, and words
        that a cut may have split are left to the part that holds them whole.
        """
        if len(span) <= SHORT_SPAN:
            return self.remembered(span)
        words = []
        for start in range(0, max(1, len(span) - SHARED), PART - SHARED):
            part = self.restore(span[start : start + PART]).split(" ")
            words += part[start > 0 : len(part) - (start + PART < len(span))] or part
        return " ".join(words)

    def restore(self, span: str) -> str:
        """The most likely plain words behind ``span``; other letters stay as they are.

        Signs between letters are dropped or end a word, whichever is likelier.
        """
        # Per last two letters: the score, and the path as (path before, letter).
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before, run = "", 0
        for c in span:
            if c in LOOKS:
                options = [(x, LOOK_COST) for x in LOOKS[c]]
            elif c.isalpha():
                options = [(c, 0.0)]
            else:
                options = [("", 0.0), (" ", 0.0)]
            run = run + 1 if c == before else 1
            if run > 1:
                options.append(("", REPEAT_COST if run > 2 else DOUBLE_COST))
            if c in "!|+" and c == span[-1]:
                options.append(("", 0.0))
            before = c
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in paths.items():
                chances = self.chances[a][b]
                for x, cost in options:
                    if not x:
                        state, new = (a, b), score - cost
                    elif x == " ":
                        if not b:
                            continue
                        state, new = (b, 0), score - cost + chances[0]
                    else:
                        code = ord(x) - 96 if "a" <= x <= "z" else 27
                        state, new = (b, code), score - cost + chances[code]
                    if state not in after or after[state][0] < new:
                        after[state] = new, (path, x) if x else path
            paths = after
        path = max(paths.items(), key=lambda p: p[1][0] + (self.chances[p[0][0]][p[0][1]][0] if p[0][1] else 0.0))[1][1]
        letters = []
        while path:
            path, x = path
            letters.append(x)
        return "".join(reversed(letters)).strip()


def lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the texts in lower case."""
    return text.utf8(pc.utf8_lower(texts.cast(pa.large_string())))


def all_features(texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """Features of the plain and the restored words, and the text each belongs to."""
    data, offsets = lowered(texts)
    hashes, rows = feature_hashes(data, offsets)
    found = [(row, decoder.read(span)) for row, span in disguised(data, offsets)]
    if found:
        of, words = zip(*found, strict=True)
        more, place = feature_hashes(*text.utf8(pa.array(words)))
        hashes, rows = np.concatenate([hashes, more]), np.concatenate([rows, np.array(of)[place]])
    return hashes, rows


def letter_chances(labelled: DataFrame) -> np.ndarray:
    """The character model, counted over the words of all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(28**3, np.int64)
        for batch in batches:
            for part in text.steps(batch, "text"):
                data, offsets = lowered(part.column("text"))
                codes = LETTER[np.insert(data, np.repeat(offsets, 2), 0x20)]
                triples = (codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:]
                sums += np.bincount(triples[(codes[1:-1] > 0) | (codes[2:] > 0)], minlength=len(sums))
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"triple": seen, "n": sums[seen]})

    rows = labelled.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect()
    counts = np.full(28**3, 0.01)
    for triple, n in rows:
        counts[triple] += n
    counts = counts.reshape(28, 28, 28)
    # A word starts after any other, so what came before its edge does not matter.
    counts[:, 0] = counts[:, 0].sum(axis=0)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def fitted_weights(labelled: DataFrame, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The features' hashes in order, their weights and the base of a logistic model."""
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    none = np.array([0], np.uint64), np.zeros(1)
    if not toxic or not clean:
        return *none, 3.0 if toxic else -3.0

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(chances)
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, rows = all_features(part.column("text"), decoder)
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                hashes, marks = hashes[fresh], part.column("toxic").to_numpy()[rows[fresh]]
                names, at = np.unique(hashes, return_index=True)
                if len(names):
                    bad = np.add.reduceat(marks.astype(np.int64), at)
                    every = np.diff(np.append(at, len(hashes)))
                    yield pa.record_batch({"feature": names.view(np.int64), "toxic": bad, "clean": every - bad})

    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    rows = (
        labelled.select("text", "toxic")
        .mapInArrow(present, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= LEAST_TOXIC) & (odds >= LEAST_ODDS))
        .orderBy(F.desc(F.log(odds) * F.sqrt("toxic")), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    if not rows:
        return *none, math.log(toxic / clean)
    names = np.sort(np.array([r.feature for r in rows], np.int64).view(np.uint64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(chances)
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, row = all_features(part.column("text"), decoder)
                place = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                hit = names[place] == hashes
                lists: list[set[int]] = [set() for _ in range(part.num_rows)]
                for i, p in zip(row[hit].tolist(), place[hit].tolist(), strict=True):
                    lists[i].add(p)
                yield pa.record_batch({"toxic": part.column("toxic"), "places": pa.array([sorted(x) for x in lists], pa.list_(pa.int32()))})

    present_at = F.udf(lambda places: Vectors.sparse(len(names), places, [1.0] * len(places)), VectorUDT())
    rows = saved(labelled.select("text", F.col("toxic").cast("int")).mapInArrow(known, "toxic int, places array<int>"))
    model = LogisticRegression(
        featuresCol="present", labelCol="toxic", regParam=RIDGE / (toxic + clean), standardization=False, maxIter=100
    ).fit(rows.select("toxic", present_at("places").alias("present")))
    return names, model.coefficients.toArray(), model.intercept


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every text from 0 to 1; 0.5 and more means toxic.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (1 or 0).
    The models are fitted on all labelled texts.  Only texts are used to score.

    Returns one row per document: doc_id and score.  Null and empty texts get
    the score of a text without any known feature.
    """
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    labelled = stored(documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id").select("text", "toxic"))
    chances = letter_chances(labelled)
    names, weights, base = fitted_weights(labelled, chances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(chances)
        for batch in batches:
            for part in text.steps(batch, "text"):
                hashes, row = all_features(part.column("text"), decoder)
                place = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                hit = names[place] == hashes
                pairs = np.unique(row[hit] * len(names) + place[hit])
                total = base + np.bincount(pairs // len(names), weights[pairs % len(names)], minlength=part.num_rows)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )
