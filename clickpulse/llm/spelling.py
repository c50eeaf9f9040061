"""Groups of spelling variants, found through pairs of trie nodes.

All words stand in two tries, one read forwards and one backwards, whose nodes
are numbered.  A word without its letter at place ``i`` is then just a pair of
numbers: the node of what comes before and the node of what comes after.  Two
words that differ in one replaced letter share such a pair, and a word that has
one letter more shares one with the whole of the shorter word, cut at the same
place.  Equal pairs mean equal letters, so what they join needs no check.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.frames import saved, spread_join

# Latin letters; only A to Z have their case ignored.
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 19


def lower_latin(body: str | None) -> str:
    """The text with A to Z in lower case and all else as it is."""
    return (body or "").encode("utf-8", "replace").lower().decode()


def word_counts(texts: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of Latin letters in column ``text`` and how often each occurs.

    Only words of at least ``min_length`` letters and ``min_count`` occurrences
    are returned, as word and n.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for body in batch.column("text"):
                found.update(LETTERS.findall(lower_latin(body.as_py())))
                if len(found) > HELD_WORDS:
                    yield table(found)
                    found = Counter()
        yield table(found)

    def table(found: Counter) -> pa.RecordBatch:
        long = {w: n for w, n in found.items() if len(w) >= min_length}
        return pa.record_batch({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

    parts = texts.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _numbered(rows: Iterator[tuple[str, int]], start: tuple[str, list[int]]) -> Iterator[tuple[str, list[int]]]:
    """Each word's trie nodes: those it shares with the word before it, and new ones.

    Each word comes with the least number that is free for its new nodes.
    """
    before, nodes = start
    for word, free in rows:
        common = len(commonprefix([before, word])) if nodes else -1
        nodes = nodes[: common + 1] + [free + depth for depth in range(common + 1, len(word) + 1)]
        before = word
        yield word, nodes


def _free_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    free = None
    for batch in batches:
        for word, part in zip(batch.column("key").to_pylist(), batch.column("part").to_pylist(), strict=True):
            free = part << 40 if free is None else free
            yield word, free
            free += len(word) + 1


def trie_nodes(words: DataFrame) -> DataFrame:
    """Numbers the nodes of the trie of the distinct words in column ``key``.

    Returns key and nodes: for each length from 0, the number of the node that
    the word's first letters lead to.  A word's last node is its own, and these
    numbers are in the order of the words.

    Words are sorted and numbered in many tasks.  Words of neighbouring tasks
    may share nodes, so each task's first and last word are compared on the
    driver, and the numbers they share are passed on.
    """
    rows = saved(words.select("key").repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id().cast("long")))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in _numbered(_free_numbers(batches), ("", [])):
            first = first or last
        if first:
            yield pa.RecordBatch.from_pylist([{"opens": first[0], "at": first[1][0], "word": last[0], "nodes": last[1]}])

    starts: dict[int, tuple[str, list[int]]] = {}
    before: tuple[str, list[int]] = ("", [])
    for row in sorted(rows.mapInArrow(edges, "opens string, at long, word string, nodes array<long>").collect(), key=lambda r: r.at):
        starts[row.at >> 40] = before
        common = len(commonprefix([before[0], row.opens, row.word])) + 1
        before = (row.word, before[1][:common] + row.nodes[len(before[1][:common]) :])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in batches:
            if head.num_rows:
                start = starts[head.column("part")[0].as_py()]
                rest = (b for source in ([head], batches) for b in source)
                rows = _numbered(_free_numbers(rest), start)
                while some := list(islice(rows, 10_000)):
                    yield pa.record_batch({"key": [w for w, _ in some], "nodes": pa.array([n for _, n in some], pa.list_(pa.int64()))})

    return rows.mapInArrow(number, "key string, nodes array<long>")


# A word with a letter left out at each place, and the word cut at each place.
# ``lead`` marks the first letter of a run of equal ones: leaving out any of them gives the same.
PAIRS = """concat(
    transform(slice(ahead, 2, size(ahead)), (_, i) -> struct(
        ahead[i] AS before, behind[size(ahead) - 2 - i] AS after, false AS whole,
        i = 0 OR substring(word, i, 1) != substring(word, i + 1, 1) AS lead)),
    transform(ahead, (node, i) -> struct(
        node AS before, behind[size(ahead) - 1 - i] AS after, true AS whole, false AS lead)))"""

# For each word of a pair: how many words it is near to there, and the most frequent of them.
NEAR = """transform(found, m -> if(m.whole,
    struct(m.id AS id, size(filter(found, o -> o.lead)) AS n_near, get(filter(found, o -> o.lead), 0) AS best),
    struct(m.id AS id,
        size(filter(found, o -> o.id != m.id AND (NOT o.whole OR m.lead))) AS n_near,
        get(filter(found, o -> o.id != m.id AND (NOT o.whole OR m.lead)), 0) AS best)))"""


def near_words(words: DataFrame) -> DataFrame:
    """For each word how many others differ by one letter, and the most frequent of them.

    Needs distinct words in ``word`` and their frequency in ``n``.  Two words
    are near if one letter inserted, deleted or replaced turns one into the
    other.  Returns word, n, id (in the order of the words), n_near, and best:
    id and n of the near word with the largest n, the first of equal ones.

    A pair of nodes joins at most one word for each letter of the alphabet and
    the word without the letter, so no pair has many words to compare.
    """
    ahead = trie_nodes(words.select(F.col("word").alias("key"))).select(F.col("key").alias("word"), F.col("nodes").alias("ahead"))
    behind = trie_nodes(words.select(F.reverse("word").alias("key"))).select(F.reverse("key").alias("word"), F.col("nodes").alias("behind"))
    nodes = saved(words.join(ahead, "word").join(behind, "word").withColumn("id", F.element_at("ahead", -1)))
    near = (
        nodes.select("id", "n", F.explode(F.expr(PAIRS)).alias("pair"))
        .groupBy("pair.before", "pair.after")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "id", "pair.whole", "pair.lead"))).alias("found"))
        .filter("size(found) > 1")
        .select(F.inline(F.expr(NEAR)))
        .filter("n_near > 0")
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.less", "best.id")).alias("best"))
    )
    return nodes.select("word", "n", "id").join(near, "id", "left").select(
        "word",
        "n",
        "id",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.id").isNotNull(), F.struct("best.id", (-F.col("best.less")).alias("n"))).alias("best"),
    )


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Ties each word to the spelling that it is probably a variant of.

    Needs distinct words in ``word`` and their frequency in ``n``, as from
    :func:`word_counts`.  A word's form is the most frequent word that differs
    by one letter (see :func:`near_words`), if that is at least ``ratio`` (above
    1) times as frequent.  Its root is where following forms ends.

    Returns word, form, root (the word itself if it has no form), n, n_near
    and form_n.
    """
    near = saved(near_words(saved(words)).withColumn("form_id", F.expr(f"if(best.n >= {ratio} * n, best.id, null)")))
    roots = saved(near.filter("form_id is not null").select("id", F.col("form_id").alias("root_id")))
    while True:
        higher = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("higher"))
        longer = saved(spread_join(roots, higher, ["root_id"]))
        if longer.filter("higher is not null").isEmpty():
            break
        roots = longer.select("id", F.coalesce("higher", "root_id").alias("root_id"))
    names = near.select("id", "word", "n")
    form = names.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = names.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    tied = near.drop("best").join(roots, "id", "left")
    return spread_join(spread_join(tied, form, ["form_id"]), root, ["root_id"]).select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
