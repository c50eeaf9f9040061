"""Removal of repeated passages, against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickpulse.llm import repeats


def made_up_texts() -> list[str | None]:
    """Random texts that share passages, some at edges, overlapping or within one text."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A", "a"]
    passages = [draw.choices(words, k=k) for k in (49, 50, 51, 70, 130)]
    texts = []
    for _ in range(80):
        parts: list[str] = []
        for _ in range(draw.randrange(1, 5)):
            parts += draw.choices(words, k=draw.choice([0, 1, 5, 60]))
            passage = draw.choice(passages)
            cut = draw.choice([0, 0, 1, 10, 20])
            parts += passage[cut : len(passage) - draw.choice([0, 0, 1, 10])]
        texts.append(draw.choice([" ", "\n", " \t "]).join(parts))
    same = " ".join(["la"] * 140)
    return [*texts, texts[3], texts[3], None, "", "  \n", same, same + " la", "x " + same, " ".join(["la"] * 49)]


@pytest.mark.parametrize("size", [50, 12])
def test_repeats_equal_brute_force(spark, size):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, texts[3], "no id")]
    random.Random(1).shuffle(rows)
    first: dict[tuple, int] = {}
    words = [(t or "").encode().split() for t in texts]
    for i, ws in enumerate(words):
        for k in range(len(ws) - size + 1):
            first.setdefault(tuple(ws[k : k + size]), i)
    want = {}
    for i, ws in enumerate(words):
        gone = np.zeros(len(ws), bool)
        for k in range(len(ws) - size + 1):
            if first[tuple(ws[k : k + size])] < i:
                gone[k : k + size] = True
        want[i] = (b" ".join(w for w, g in zip(ws, gone, strict=True) if not g).decode(), len(ws), int(gone.sum()))
    want[None] = (" ".join(texts[3].split()), len(words[3]), 0)
    documents = spark.createDataFrame(rows, "doc_id long, text string, code string").repartition(5)
    got = repeats.without_repeats(documents, size).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.text, row.n_words, row.n_removed) == want[row.doc_id]
        assert sum(s["to"] - s["from"] for s in row.removed) == row.n_removed
    assert repeats.without_repeats(documents.limit(0)).count() == 0


def test_the_last_of_equal_values_is_the_least():
    values = np.array([3, 1, 1, 2, 0, 0, 5, 1], np.uint64)
    for width in range(1, 9):
        want = [max(range(i, i + width), key=lambda k: (-int(values[k]), k)) for i in range(9 - width)]
        assert repeats.rightmost_least(values, width).tolist() == want
