"""Near-duplicate embeddings by dual traversal of a cover tree.

On unit vectors a cosine threshold is a distance threshold.  A tree of nested
levels, each with half the radius of the one above, is built over a bounded
sample; every vector then goes down to its nearest node, and each node learns
the greatest distance of the vectors below it.  Two nodes whose balls lie
further apart than the threshold hold no pair, and neither do the nodes below
them, so a traversal of pairs of nodes from the root leaves the few pairs of
leaves that must be compared.  Leaves are dealt into blocks of bounded size,
and each pair of blocks is compared exactly in one task.

The sample only shapes the tree: all vectors are compared under bounds that
hold for all of them, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import components
from clickpulse.llm.frames import groups, saved

# Vectors that shape the tree, vectors per block, and the least share of the sample worth a node of its own.
SAMPLE, BLOCK, LEAST_SHARE = 1024, 4096, 1 / 64
LEVELS = 4
# Vectors of a block that are compared with another block in one step.
AT_ONCE = 256
# Above the rounding error of a cosine in single precision.
ROUNDING = 1e-5


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors and those vectors scaled to length one.

    ``column`` holds vectors of one size and no null ones.  Zero vectors and
    those with null or non-finite numbers are left out.
    """
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    rows = numbers.reshape(len(column), len(numbers) // max(1, len(column)))
    largest = np.abs(rows).max(axis=1, initial=0.0)
    good = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    scaled = rows[good] / largest[good, None]
    return good, scaled / np.sqrt(np.vecdot(scaled, scaled))[:, None]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two sets of unit vectors."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * a @ b.T))


class CoverTree:
    """Nested levels of centres with halving radii over a sample of unit vectors."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres = [sample[0]]
        self.children: list[np.ndarray] = [np.empty(0, np.int64)]
        level = [(0, sample)]
        for depth in range(LEVELS):
            below = []
            for node, members in level:
                if len(members) <= max(1, LEAST_SHARE * len(sample)):
                    continue
                left, own = members, []
                while len(left):
                    own.append(left[0])
                    left = left[distances(left, left[:1])[:, 0] > 2.0**-depth]
                nearest = distances(members, np.stack(own)).argmin(axis=1)
                large = np.bincount(nearest, minlength=len(own)) > LEAST_SHARE / 4 * len(sample)
                kept = [c for c, is_large in zip(own, large, strict=True) if is_large]
                if len(kept) < 2:
                    continue
                nearest = distances(members, np.stack(kept)).argmin(axis=1)
                first = len(self.centres)
                self.children[node] = np.arange(first, first + len(kept))
                self.centres += kept
                self.children += [np.empty(0, np.int64)] * len(kept)
                below += [(first + i, members[nearest == i]) for i in range(len(kept))]
            level = below

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf that each vector reaches by its nearest child, and the distance to its centre."""
        node = np.zeros(len(vectors), np.int64)
        open_nodes = [0] if len(self.children[0]) else []
        while open_nodes:
            at = open_nodes.pop()
            rows = np.flatnonzero(node == at)
            below = self.children[at]
            if len(rows):
                centres = np.stack([self.centres[c] for c in below])
                node[rows] = below[distances(vectors[rows], centres).argmin(axis=1)]
            open_nodes += [c for c in below if len(self.children[c])]
        gap = vectors - np.stack(self.centres)[node]
        return node, np.sqrt((gap * gap).sum(axis=1))

    def near_leaves(self, reach: dict[int, float], threshold: float) -> list[tuple[int, int]]:
        """Pairs of leaves, each with itself too, whose balls lie within ``threshold``.

        ``reach`` has the greatest distance from the centre in each filled leaf.
        """
        radius = np.full(len(self.centres), -np.inf)
        for node in reversed(range(len(self.centres))):
            radius[node] = reach.get(node, -np.inf)
            for c in self.children[node]:
                gap = distances(self.centres[node][None], self.centres[c][None])[0, 0]
                radius[node] = max(radius[node], gap + radius[c])
        found, pairs = [], [(0, 0)]
        while pairs:
            a, b = pairs.pop()
            gap = 0.0 if a == b else distances(self.centres[a][None], self.centres[b][None])[0, 0]
            if not gap <= radius[a] + radius[b] + threshold + ROUNDING:
                continue
            if not len(self.children[a]) and not len(self.children[b]):
                found.append((int(a), int(b)))
            elif a == b:
                below = self.children[a]
                pairs += [(c, d) for i, c in enumerate(below) for d in below[i:]]
            elif not len(self.children[b]) or (len(self.children[a]) and radius[a] >= radius[b]):
                pairs += [(c, b) for c in self.children[a]]
            else:
                pairs += [(a, c) for c in self.children[b]]
        return found


def block_links(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Ids and weights of links within a pair of blocks, and links that connect all that is linked."""
    ids, weight, block = (group.column(c).to_numpy() for c in ("id", "weight", "block"))
    vectors = np.frombuffer(b"".join(group.column("vector").to_pylist()), float).reshape(len(ids), -1)
    same = group.column("low")[0].as_py() == group.column("high")[0].as_py()
    first = np.flatnonzero(block == group.column("low")[0].as_py())
    second = first if same else np.flatnonzero(block != group.column("low")[0].as_py())
    linked = np.zeros((len(first), len(second)), bool)
    left, right = vectors[first].astype(np.float32), vectors[second].astype(np.float32).T
    for start in range(0, len(first), AT_ONCE):
        near = left[start : start + AT_ONCE] @ right
        linked[start : start + AT_ONCE] = near >= cosine
        i, j = np.divmod(np.flatnonzero(np.abs(near - cosine) <= ROUNDING), len(second))
        linked[start + i, j] = np.einsum("ij,ij->i", vectors[first[start + i]], vectors[second[j]]) >= cosine
    if same:
        np.fill_diagonal(linked, False)
    # Vectors without a link here play no further part.
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, first, second = linked[np.ix_(rows, columns)], first[rows], second[columns]
    sums = np.zeros(len(ids), np.int64)
    sums[first] += linked @ weight[second]
    if not same:
        sums[second] += weight[first] @ linked
    edges = []
    rows_left, columns_left = np.ones(len(first), bool), np.ones(len(second), bool)
    for root in range(len(first)):
        if not rows_left[root]:
            continue
        rows = np.array([root])
        while len(rows):
            rows_left[rows] = False
            columns = np.flatnonzero(linked[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            edges += [(int(ids[first[root]]), int(x)) for x in ids[second[columns]]]
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & rows_left)
            edges += [(int(ids[first[root]]), int(x)) for x in ids[first[rows]]]
    return ids[sums > 0], sums[sums > 0], edges


def near_vector_groups(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links vectors whose cosine is at least ``cosine`` and groups them by their links.

    ``embeddings`` needs vec_id and embedding.  Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing.  Neither do
    vectors of another size than most have (the smaller size on a tie).

    Returns one row per vector: vec_id, n_links (other vectors linked to it
    directly), component_id (the least vec_id reachable by links, itself
    included) and kept (vec_id equals component_id).  Rows without a vec_id
    link with nothing and are kept.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = unit_rows(batch.column("embedding"))
            ids = batch.column("vec_id").take(pa.array(rows))
            yield pa.record_batch({"vec_id": ids, "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    size = F.size("embedding")
    usual = embeddings.filter(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = embeddings.dropna(subset=["vec_id"]).filter(size == (usual.size if usual else 0))
    units = usable.mapInArrow(scale, "vec_id long, vector binary")
    units = saved(units.withColumn("digest", F.md5("vector")))
    single = units.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    single = saved(single)
    count = single.count()
    if not count:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = int(min(1.0, SAMPLE / count) * 1_000_000) + 1
    sample = single.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").limit(2 * SAMPLE).collect()
    sample = sample or single.select("vector").limit(1).collect()
    tree = CoverTree(np.stack([np.frombuffer(r.vector, float) for r in sample]))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), float).reshape(batch.num_rows, -1)
                leaf, gap = tree.leaves(vectors)
                yield pa.record_batch([*batch.columns, pa.array(leaf), pa.array(gap)], [*batch.schema.names, "leaf", "gap"])

    placed = saved(single.drop("digest").mapInArrow(descend, "id long, weight long, vector binary, leaf long, gap double"))
    leaves = placed.groupBy("leaf").agg(F.max("gap").alias("reach"), F.ceil(F.count("*") / BLOCK).alias("parts")).orderBy("leaf").collect()
    ends = np.cumsum([r.parts for r in leaves]).tolist()
    blocks = {r.leaf: (end - r.parts, r.parts) for r, end in zip(leaves, ends, strict=True)}
    near = tree.near_leaves({r.leaf: r.reach for r in leaves}, float(np.sqrt(2 - 2 * cosine)))
    partners = [(a, *blocks[a], *blocks[b]) for x, y in near for a, b in {(x, y), (y, x)}]
    partners = embeddings.sparkSession.createDataFrame(partners, "leaf long, start long, parts long, other_start long, other_parts long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["low", "high"]):
            ids, sums, edges = block_links(group, cosine)
            a, b = zip(*edges, strict=True) if edges else ((), ())
            none = [None] * len(edges)
            yield pa.record_batch(
                {
                    "a": pa.array([*ids.tolist(), *a], pa.int64()),
                    "b": pa.array([None] * len(ids) + [*b], pa.int64()),
                    "n": pa.array([*sums.tolist(), *none], pa.int64()),
                }
            )

    other = F.explode(F.sequence(F.col("other_start"), F.col("other_start") + F.col("other_parts") - 1))
    dealt = (
        placed.join(F.broadcast(partners), "leaf")
        .withColumn("block", F.col("start") + F.pmod(F.xxhash64("id"), "parts"))
        .select("id", "weight", "vector", "block", other.alias("other"))
        .select("id", "weight", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = saved(
        dealt.repartition("low", "high").sortWithinPartitions("low", "high", "id").mapInArrow(compare, "a long, b long, n long")
    )
    links = found.filter("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups_of = components(found.filter("n is null").select("a", "b")).toDF("id", "component")
    result = single.select("digest", "id", "weight").join(links, "id", "left").join(groups_of, "id", "left")
    linked = units.select("vec_id", "digest").join(result, "digest").select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").join(linked.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
