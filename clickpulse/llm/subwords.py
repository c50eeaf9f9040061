"""Subword ids of many texts, with frequent words encoded once per worker.

A byte-level tokenizer never joins a word with the white space after it, nor
a letter with a full stop or comma.  So the ids of a text are those of its
pieces: words with the space or line feed before them, and such marks.  Pieces
repeat, so their ids are kept in a table by hash.  A text with a run of white
space, where this does not hold, is one piece.
"""

from __future__ import annotations

import json
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken

from clickpulse.llm import text

# Places for pieces in a worker's table, and ids it holds before it starts anew.
TABLE_BITS = 21
KEPT_IDS = 12_000_000

# How byte-level vocabularies of this family cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def subwords(definition: str) -> Subwords:
    """The encoder for a tokenizer's JSON text; one per worker process."""
    return Subwords(definition)


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece of the texts begins, in bytes."""
    blank = (data == 0x20) | (data == 0x0A)
    starts = blank.copy()
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    # Latin letters of two bytes; the lead byte also has a multiplication and a division sign.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts[1:] |= letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    run = blank.copy()
    run[:-1] &= blank[1:]
    filled = offsets[1:] > offsets[:-1]
    run[offsets[1:][filled] - 1] = blank[offsets[1:][filled] - 1]
    for i in np.unique(np.searchsorted(offsets, np.flatnonzero(run), side="right") - 1):
        starts[offsets[i] : offsets[i + 1]] = False
    starts[offsets[:-1][filled]] = True
    return np.flatnonzero(starts)


class Subwords:
    """Encodes texts into ids.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose ids
    follow the order of its merges.  Strings of special tokens in a text get the
    ids of these tokens.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        letters = byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in tokenizer["model"]["vocab"].items()
            if token not in special
        }
        self.tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = [token.encode() for token in special]
        self.clear()

    def clear(self) -> None:
        """Empties the table of known pieces."""
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.first = np.zeros(1 << TABLE_BITS, np.int32)
        self.size = np.zeros(1 << TABLE_BITS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodes pieces and returns where their ids lie among the kept ones."""
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        raw = data.tobytes()
        encode = self.coder.encode_ordinary
        if any(token in raw for token in self.special):
            encode = partial(self.coder.encode, allowed_special="all")
        found = [encode(raw[a:b].decode("utf-8", "replace")) for a, b in spans]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        fresh = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        while self.used + len(fresh) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(fresh)] = fresh
        firsts = self.used + np.cumsum(sizes) - sizes
        self.used += len(fresh)
        return firsts.astype(np.int32), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets in them; null counts as empty."""
        ids, offsets, _, _ = self.encoded(texts)
        return ids, offsets

    def located(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`encode`, with the byte where each id's part of the texts begins."""
        ids, offsets, sums, starts = self.encoded(texts)
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, offsets, ends[:-1] + np.repeat(starts - ends[sums[:-1]], np.diff(sums))

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`encode`, with each piece's offsets in the ids and the byte where it begins."""
        if self.used > KEPT_IDS:
            self.clear()
        data, offsets = text.utf8(texts)
        starts = pieces(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = text.span_hashes(data, starts, ends)
        place = (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
        first, size = self.first[place], self.size[place]
        missed = np.flatnonzero(self.keys[place] != hashes)
        if len(missed):
            _, one, each = np.unique(hashes[missed], return_index=True, return_inverse=True)
            one = missed[one]
            at, length = self.learn(data, starts[one], ends[one])
            self.keys[place[one]], self.first[place[one]], self.size[place[one]] = hashes[one], at, length
            first[missed], size[missed] = at[each], length[each]
        sums = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.arange(sums[-1]) + np.repeat(first - sums[:-1], size)]
        return ids, sums[np.searchsorted(starts, offsets)], sums, starts
