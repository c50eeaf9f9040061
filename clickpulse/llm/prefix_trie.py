"""The prefix trie of conversations, with subtree totals by parallel tree contraction.

Conversations that open with the same turns share the nodes of those turns.
What a serving cache or a packed training batch would save by keeping each
shared opening once is a total over subtrees.  Such totals are found in rounds
of joins, whose number grows with the logarithm of the trie's size and not with
its depth: each round rakes all leaves into their parents and compresses chains
of single children, and afterwards the contracted nodes are put back in reverse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.frames import saved, spread_join

# Bytes of joined ids that one row carries on the way to a node's digest.
ID_BYTES = 1 << 20

Carry = tuple[int | None, int, int, int]
NOTHING: Carry = (None, 0, 0, 0)


def _running(batches: Iterator[pa.RecordBatch], before: Carry) -> Iterator[tuple[pa.RecordBatch, Carry, dict]]:
    """Numbers the turns of sorted conversations and hashes each one's path.

    ``before`` holds the last conversation of the rows before these, its number
    of turns and its path.  Yields each batch with the same for its own last
    row, and the columns found.  A path is the sum of each turn's code times a
    power of an odd base, so it can go on from the sum of an earlier part.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch.column("conv_id").to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        start = np.repeat(first, np.diff(np.append(first, n)))
        last, count, *sums = before
        goes_on = (start == 0) & (ids[0] == last)
        depth = np.arange(n) - start + 1 + np.where(goes_on, count, 0)
        size = text.table_size(n)
        found = {"depth": depth}
        for name, total in zip("ab", sums, strict=True):
            codes = batch.column(name).to_numpy().view(np.uint64)
            sums_here = np.zeros(n + 1, np.uint64)
            np.cumsum(codes * text.powers(text.BASE, size)[:n], out=sums_here[1:])
            path = (sums_here[1:] - sums_here[start]) * text.powers(text.BASE_INVERSE, size)[start]
            scale = np.uint64(pow(text.BASE, count, 1 << 64))
            path = np.where(goes_on, path * scale + np.uint64(total), path)
            above = np.append(np.uint64(total), path[:-1])
            above[depth == 1] = 0
            found[name], found[f"above_{name}"] = path.view(np.int64), above.view(np.int64)
        before = (int(ids[-1]), int(depth[-1]), *(int(found[c][-1]) % (1 << 64) for c in "ab"))
        yield batch, before, found


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with their place in it, from 1, and their path.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn`` (null first), then role and text; a null role or text counts as
    empty, repeated rows each count, and rows without a conv_id are left out.

    Returns conv_id, role, text, depth (the place), a and b (together a hash of
    all turns up to this one), and above_a and above_b (the same without this
    one).  Long conversations are shared by several tasks; only one row a
    task, about the conversation it ends in, passes through the driver.
    """
    order = ["conv_id", "turn", "role", "text"]
    tidy = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    rows = saved(
        tidy.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text", F.spark_partition_id().alias("part"))
    ).withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "role", "text")})

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = last = None
        for batch, last, _ in _running(batches, NOTHING):
            if opening is None:
                opening = (batch.column("part")[0].as_py(), batch.column("conv_id")[0].as_py())
        if opening:
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "opens", "conv_id", "turns", "a", "b"), (*opening, *last[:2], *map(str, last[2:])), strict=True))])

    starts, before = {}, NOTHING
    found = rows.select("conv_id", "part", "a", "b").mapInArrow(ends, "part long, opens long, conv_id long, turns long, a string, b string")
    for row in sorted(found.collect()):
        starts[row.part] = before
        here = (row.conv_id, row.turns, int(row.a), int(row.b))
        if row.opens == row.conv_id == before[0]:
            _, turns_before, *sums = before
            scale = pow(text.BASE, turns_before, 1 << 64)
            here = (row.conv_id, turns_before + row.turns, *((s + scale * h) % (1 << 64) for s, h in zip(sums, here[2:], strict=True)))
        before = here

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in batches:
            if head.num_rows:
                rest = (b for source in ([head], batches) for b in source)
                for batch, _, found in _running(rest, starts[head.column("part")[0].as_py()]):
                    kept = {c: batch.column(c) for c in ("conv_id", "role", "text")}
                    yield pa.record_batch(kept | {c: pa.array(v) for c, v in found.items()})

    return rows.mapInArrow(
        number, "conv_id long, role string, text string, depth long, a long, above_a long, b long, above_b long"
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ids in ascending order; needs a, b and conv_id.

    Ids are first joined in pieces, in tasks that share a node's ids by range,
    so the task that hashes a node only streams through a few long strings.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            cuts = np.union1d(np.flatnonzero(new), np.arange(0, batch.num_rows, ID_BYTES // 20))
            words = list(map(str, ids.tolist()))
            joined = [",".join(words[i:j]) for i, j in zip(cuts, np.append(cuts[1:], len(words)), strict=True)]
            yield pa.record_batch({"a": a[cuts], "b": b[cuts], "first": ids[cuts], "ids": joined})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r, strict=True)) for r in out], SCHEMA)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": state.hexdigest()}], SCHEMA)

    SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()})
    pieces = (
        ends.repartitionByRange("a", "b", "conv_id")
        .sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(join, "a long, b long, first long, ids string")
    )
    return (
        pieces.repartition("a", "b")
        .sortWithinPartitions("a", "b", "first")
        .mapInArrow(digest, "a long, b long, ends_sha256 string")
    )


def subtree_totals(tree: DataFrame, weights: list[str]) -> DataFrame:
    """Sums ``weights`` over the subtree of every node, itself included.

    ``tree`` has whole-number columns id, parent (null for a root) and depth,
    and the weights.  Returns id and the totals.

    Each node knows how many children it has left and their ids combined by
    exclusive or, which is the id itself once a single child is left.  A round
    adds every leaf to its parent and takes out single-child nodes of which no
    two are neighbours: those whose depth has a given bit set, unless the child
    is such a node too.  On a plain chain that is every other node.
    """
    kids = tree.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"), F.bit_xor("id").alias("kid"))
    live = saved(
        tree.join(kids, "id", "left").select(
            "id",
            "parent",
            "depth",
            F.coalesce("kids", F.lit(0)).alias("kids"),
            F.coalesce("kid", F.lit(0)).alias("kid"),
            *[F.col(w).cast("long").alias(w) for w in weights],
            *[F.lit(0).cast("long").alias(f"up_{w}") for w in weights],
        )
    )
    bits = max(1, int(live.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds: list[tuple[DataFrame, DataFrame]] = []
    size = live.count()
    while size:
        bit = F.lit(1 << (len(rounds) % bits))
        marked = (F.col("kids") == 1) & F.col("parent").isNotNull() & (F.col("depth").bitwiseAND(bit) > 0)
        below = live.filter("kids > 0").filter(~marked).select(
            F.col("id").alias("kid"), *[F.col(f"up_{w}").alias(f"kid_{w}") for w in weights]
        )
        gone = saved(live.filter(marked).join(below, "kid"))
        leaves = live.filter("kids = 0")
        over = [(F.col(w) + F.col(f"kid_{w}")).alias(w) for w in weights]
        rounds.append((leaves.select("id", *weights), gone.select("id", "kid", *over)))

        def change(rows: DataFrame, to: str, weight: str | None, **columns: Column) -> DataFrame:
            """What ``rows`` change in the nodes that column ``to`` names."""
            sums = {w: F.col(w) + F.col(f"up_{w}") for w in weights}
            none = {w: F.lit(0).cast("long") for w in weights}
            return rows.select(
                F.col(to).alias("id"),
                columns.get("above", F.lit(None).cast("long")).alias("above"),
                columns.get("fewer", F.lit(0)).alias("fewer"),
                columns.get("swap", F.lit(0).cast("long")).alias("swap"),
                *[(sums if weight == "own" else none)[w].alias(f"more_{w}") for w in weights],
                *[(sums if weight == "link" else none)[w].alias(f"link_{w}") for w in weights],
            )

        changes = (
            change(leaves.filter("parent is not null"), "parent", "own", fewer=F.lit(1), swap=F.col("id"))
            .union(change(gone, "parent", None, swap=F.col("id").bitwiseXOR(F.col("kid"))))
            .union(change(gone, "kid", "link", above=F.col("parent")))
            .groupBy("id")
            .agg(
                F.max("above").alias("above"),
                F.sum("fewer").alias("fewer"),
                F.bit_xor("swap").alias("swap"),
                *[F.sum(f"{k}_{w}").alias(f"{k}_{w}") for k in ("more", "link") for w in weights],
            )
        )
        live = saved(
            live.filter("kids > 0")
            .join(gone.select("id"), "id", "left_anti")
            .join(changes, "id", "left")
            .select(
                "id",
                F.coalesce("above", "parent").alias("parent"),
                "depth",
                (F.col("kids") - F.coalesce("fewer", F.lit(0))).alias("kids"),
                F.col("kid").bitwiseXOR(F.coalesce("swap", F.lit(0))).alias("kid"),
                *[(F.col(w) + F.coalesce(f"more_{w}", F.lit(0))).alias(w) for w in weights],
                *[(F.col(f"up_{w}") + F.coalesce(f"link_{w}", F.lit(0))).alias(f"up_{w}") for w in weights],
            )
        )
        size = live.count()
    return _expanded(rounds, live.select("id", *weights), weights)


def _expanded(rounds: list[tuple[DataFrame, DataFrame]], totals: DataFrame, weights: list[str]) -> DataFrame:
    """Puts contracted nodes back, the last ones first, each from the total of its child."""
    for leaves, gone in reversed(rounds):
        below = totals.select(F.col("id").alias("kid"), *[F.col(w).alias(f"below_{w}") for w in weights])
        back = gone.join(below, "kid").select("id", *[(F.col(w) + F.col(f"below_{w}")).alias(w) for w in weights])
        totals = saved(totals.union(leaves).union(back))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, one for each distinct opening.

    ``turns`` needs conv_id, turn, role and text, read as by
    :func:`numbered_turns`.  ``conversations`` may name all conversations by
    conv_id, so that those without turns count too.  The root stands for the
    empty opening of all conversations; without any there is no node.

    Returns per node: conv_id (the least conversation that opens so), depth
    (turns of the opening), parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (characters that need no second computation when the subtree's openings
    are kept: for each node the length of its last turn for every conversation
    but one) and ends_sha256 (a digest of the conversations that end there).
    """
    paths = saved(
        numbered_turns(turns).select("conv_id", "depth", "a", "b", "above_a", "above_b", F.char_length("text").alias("chars"))
    )
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count_distinct("conv_id").alias("n_convs")).filter("n_convs > 0")
    nodes = paths.groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "above_a", "above_b", "chars")], F.count("*").alias("n_convs")
    )
    nothing = F.lit(0).cast("long")
    nodes = saved(
        nodes.unionByName(
            root.select(
                "conv_id",
                "n_convs",
                *[nothing.alias(c) for c in ("a", "b", "depth", "chars")],
                *[F.lit(None).cast("long").alias(c) for c in ("above_a", "above_b")],
            )
        ).withColumn("id", F.monotonically_increasing_id())
    )
    above = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(spread_join(nodes, above, ["above_a", "above_b"]))
    kids = nodes.dropna(subset=["parent"]).groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("tails")
    )
    nodes = nodes.join(kids, "id", "left").fillna(0, ["n_children", "tails"])
    # What follows an opening of a single conversation is a tail of that conversation:
    # one leaf, and nothing saved.  Only shared openings need their subtrees summed.
    tree = nodes.filter("n_convs > 1").select(
        "id",
        "parent",
        "depth",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("tails")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    ends = ids.distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(f"end.{c}"), nothing).alias(c) for c in "ab"]
    )
    return (
        nodes.join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), "id", "left")
        .join(_digests(ends), ["a", "b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
            F.coalesce("saved_tokens", nothing).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
