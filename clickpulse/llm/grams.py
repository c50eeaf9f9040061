"""Hashed counts of tokens and token pairs.

A token is a run of letters and digits (any byte above 127 counts as one) or
a run of other characters that are not white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickpulse.llm import text

BUCKET_BITS = 14

# 0 for white space, 1 for letters and digits, 2 for everything else.
BYTE_KIND = np.full(256, 2, np.uint8)
BYTE_KIND[text.IS_SPACE] = 0
BYTE_KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
BYTE_KIND[128:] = 1


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every token and pair of neighbouring tokens, and each text's offsets.

    Each text's last token also forms a pair with the end of the text.
    """
    data, offsets = text.utf8(texts)
    kind = BYTE_KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    edges = np.flatnonzero(first)
    ends = np.append(edges[1:], len(data))
    word = kind[edges] > 0
    starts, ends = edges[word], ends[word]
    tokens = text.span_hashes(data, starts, ends)
    at = np.searchsorted(starts, offsets)
    after = np.append(tokens[1:], np.uint64(0))
    after[at[1:][at[1:] > at[:-1]] - 1] = 0
    again = np.where(after == tokens, np.uint64(1), tokens)
    pairs = text.mix(again * np.uint64(text.BASE) + np.where(after == tokens, np.uint64(1), after))
    both = np.stack([tokens, pairs], axis=1).ravel()
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 2 * at
