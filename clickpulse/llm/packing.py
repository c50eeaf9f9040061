"""Packing of tokenized documents into fixed-length training sequences.

Documents keep their order.  A stretch of the token stream is cut into
sequences by dynamic programming over possible cuts: document ends, sentence
ends, and the points any number of full sequences after each of these.  The cost of a
path is its padding plus a penalty for each cut inside a document.  Of all
earlier cuts within reach the cheapest is found with a monotone queue, so the
work grows with the number of cuts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.subwords import subwords

# Tokens that are packed in one go.
STRETCH = 1 << 18
# Cost of a cut at a sentence end and anywhere else, in tokens of padding.
SENTENCE_CUT, BLUNT_CUT = 0, 3
# Sentence ends closer than this to the one before are not worth a look.
LEAST_GAP = 12


def best_cuts(points: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts from the first to the last point.

    ``points`` ascend and neighbours lie at most ``length`` apart.  A sequence
    shorter than ``length`` costs its padding, except that half and quarter
    sequences need none.
    """
    points, penalties = points.tolist(), penalties.tolist()
    place = {p: i for i, p in enumerate(points)}
    cost, before, keys = [0] * len(points), [0] * len(points), [points[0]] + [0] * (len(points) - 1)
    queue, head = [0], 0
    half, quarter = length // 2, length // 4
    for j in range(1, len(points)):
        here = points[j]
        while points[queue[head]] < here - length:
            head += 1
        i = queue[head]
        least = keys[i] + length - here
        for short in (half, quarter):
            k = place.get(here - short)
            if k is not None and cost[k] < least:
                i, least = k, cost[k]
        cost[j], before[j] = least + penalties[j], i
        key = keys[j] = cost[j] + here
        while len(queue) > head and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts = [len(points) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [points[i] for i in reversed(cuts)]


def cut_points(ends: np.ndarray, sentences: np.ndarray, total: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All points where a sequence may end, from 0 to ``total``, with their penalties."""
    sentences = sentences[np.diff(sentences, prepend=-length) >= LEAST_GAP]
    natural = np.union1d(np.concatenate([[0], ends, [total]]), sentences)
    chains, last = [natural], natural + length
    while len(last):
        last = last[last <= total]
        chains.append(last)
        # A chain ends where a natural cut lies just before, as that starts one of its own.
        last = np.unique(last[last - natural[np.searchsorted(natural, last, side="right") - 1] > 2 * LEAST_GAP]) + length
    points = np.unique(np.concatenate(chains))
    penalties = np.full(len(points), BLUNT_CUT)
    penalties[np.isin(points, sentences, assume_unique=True)] = SENTENCE_CUT
    penalties[np.isin(points, ends)] = 0
    penalties[-1] = 0
    return points, penalties


def binary_parts(start: int, total: int) -> list[int]:
    """Cuts a rest into sequences whose lengths are powers of two, longest first."""
    cuts = []
    for bit in reversed(range((total - start).bit_length())):
        if (total - start) >> bit & 1:
            start += 1 << bit
            cuts.append(start)
    return cuts


class Packer:
    """Collects the documents of one task and gives back their pieces."""

    def __init__(self, length: int, sentence_end: np.ndarray, first_id: int) -> None:
        self.length, self.sentence_end, self.next_id = length, sentence_end, first_id
        self.ids = np.empty(0, np.uint32)
        self.docs = pa.array([], pa.int64())
        # Of each document held: where it starts in the stream (before 0 if cut already) and its tokens.
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, docs: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Appends documents to the stream."""
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.docs = pa.concat_arrays([self.docs, docs])
        self.ids = np.concatenate([self.ids, ids])

    def pieces(self, last: bool) -> pa.RecordBatch:
        """Packs what is held; unless it is the last call, the end waits for more."""
        total = len(self.ids)
        ends = self.starts + self.sizes
        sentences = np.flatnonzero(self.sentence_end[self.ids]) + 1
        cuts = best_cuts(*cut_points(ends, sentences, total, self.length), self.length)
        if last:
            if len(cuts) > 1 and (size := cuts[-1] - cuts[-2]) & (size - 1):
                cuts = cuts[:-1] + binary_parts(cuts[-2], total)
        else:
            cuts = [c for c in cuts if c <= total - 2 * self.length] or [0]
        cuts = np.array(cuts, np.int64)
        edges = np.union1d(cuts, np.maximum(self.starts, 0))
        edges = edges[edges <= cuts[-1]]
        begin, end = edges[:-1], edges[1:]
        row = np.searchsorted(self.starts, begin, side="right") - 1
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        raw = self.ids.astype("<u4").tobytes()
        out = pa.record_batch(
            {
                "doc_id": self.docs.take(pa.array(row)),
                "start": begin - self.starts[row],
                "length": end - begin,
                "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(begin, end, strict=True)], pa.binary()),
                "doc_tokens": self.sizes[row],
                "sequence_id": self.next_id + sequence,
                "offset": begin - cuts[sequence],
            }
        )
        self.next_id += len(cuts) - 1
        left = ends > cuts[-1]
        self.ids, self.docs = self.ids[cuts[-1] :], self.docs.filter(pa.array(left))
        self.starts, self.sizes = self.starts[left] - cuts[-1], self.sizes[left]
        return out


def pack(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs whole documents into sequences of at most ``length`` tokens.

    ``documents`` needs doc_id and text; a null text counts as empty.
    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Each
    document is its ids and then ``end_id``.  Every token lands in exactly one
    piece.  Sequences shorter than ``length`` are meant to be padded to it,
    unless their length is a power of two.  Each input partition is packed on
    its own, and what is left at its end goes into sequences of such lengths.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (the piece's place in its sequence).  Repeated rows and rows
    without a doc_id are packed like any other.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords(tokenizer)
        sentence_end = np.zeros(max(coder.tokens) + 2, bool)
        sentence_end[[i for i, t in coder.tokens.items() if t.rstrip()[-1:] in (b".", b"!", b"?") or t[-1:] == b"\n"]] = True
        packer = Packer(length, sentence_end, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in text.steps(batch, "text"):
                ids, offsets = coder.encode(part.column("text"))
                sizes = np.diff(offsets) + 1
                packer.add(part.column("doc_id"), np.insert(ids, offsets[1:], end_id), sizes)
                if len(packer.ids) >= STRETCH:
                    yield packer.pieces(last=False)
        if len(packer.ids):
            yield packer.pieces(last=True)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        stream,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
