"""Spelling variants, against plain comparison of all words."""

from __future__ import annotations

import random

from clickpulse.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    # Made-up words over three letters, so that many are near and many have runs of one letter.
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 8))): draw.randrange(1, 60) for _ in range(500)}
    words |= {"x" * 3000: 7, "x" * 2999: 70, "x" * 3001: 700, "": 3}
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(7)
    want, form = {}, {}
    for w, n in words.items():
        near = [o for o in words if one_letter_apart(w, o)]
        best = min(near, key=lambda o: (-words[o], o.encode()), default=None)
        form[w] = best if best is not None and words[best] >= 2 * n else None
        want[w] = (len(near), form[w], words.get(form[w]))
    rows = spelling.spelling_variants(frame, ratio=2).collect()
    assert len(rows) == len(words)
    for row in rows:
        assert (row.n_near, row.form, row.form_n) == want[row.word]
        root = row.word
        while form[root] is not None:
            root = form[root]
        assert row.root == root
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_counted_whole(spark):
    texts = spark.createDataFrame([("Élan élan naïves, NAÏVES naïves1naïves_naïves",), (None,), ("",), ("naïves",)], "text string")
    found = {r.word: r.n for r in spelling.word_counts(texts, min_length=4, min_count=1).collect()}
    assert found == {"Élan": 1, "élan": 1, "naïves": 5, "naÏves": 1}
