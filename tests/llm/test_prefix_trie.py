"""Subtree totals of the prefix trie, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from clickpulse.llm import prefix_trie as trie


def test_only_shared_openings_are_summed(spark, monkeypatch):
    draw = random.Random(5)
    # Made-up chat turns for the test; many openings are shared, most endings are not.
    talks = {c: [draw.choice("ab") * (d + 1) if d < 3 else f"{c}-{d}" for d in range(draw.randrange(0, 9))] for c in range(40)}
    talks[40] = talks[41] = ["a", "same", "end"]
    n_convs, children = Counter(), defaultdict(set)
    for texts in talks.values():
        for d in range(len(texts) + 1):
            n_convs[tuple(texts[:d])] += 1
            if d:
                children[tuple(texts[: d - 1])].add(tuple(texts[:d]))

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(child) for child in children[node]]
        own = (n_convs[node] - 1) * len(node[-1]) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    want = Counter((len(node), n, len(children[node]), *totals(node)) for node, n in n_convs.items())
    summed, sums = [], trie.subtree_totals

    def seen(tree, weights):
        summed.append(tree.count())
        return sums(tree, weights)

    monkeypatch.setattr(trie, "subtree_totals", seen)
    turns = spark.createDataFrame([(c, d, "user", t) for c, texts in talks.items() for d, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    nodes = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    got = Counter(tuple(r) for r in nodes.select("depth", "n_convs", "n_children", "n_leaves", "saved_tokens").collect())
    assert got == want and summed == [sum(n > 1 for n in n_convs.values())]
