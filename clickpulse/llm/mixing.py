"""Mixing of document sources to target weights.

Token counts are gathered per cell of source, language and topic.  Iterative
proportional fitting rescales the cells until their sums match the target
share of every source, every language and every topic at once.  Documents are
then drawn with a probability calibrated so that the expected tokens of each
cell follow the fitted weights.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.frames import saved
from clickpulse.sources.tables import broadcast_if_small

DIMENSIONS = ["source", "lang", "topic"]

# A document's topic is the first whose marker occurs in its text, else "prose".
TOPIC_MARKERS = {
    "legal": ["License", "Copyright", "Warranty"],
    "contact": ["@"],
    "tables": [" | "],
}

# Target shares are the present ones raised to this power, so that large groups weigh less.
EVENNESS = 0.7
SWEEPS, TOLERANCE = 30, 1e-3


def topic_of(body: Column) -> Column:
    """The topic of a text by its markers."""
    topic = F.lit("prose")
    for name, markers in reversed(TOPIC_MARKERS.items()):
        found = F.lit(False)
        for marker in markers:
            found = found | F.contains(body, F.lit(marker))
        topic = F.when(found, name).otherwise(topic)
    return topic


def described(documents: DataFrame) -> list[Column]:
    """Source, language and topic (``unknown`` if null) and the number of words, named."""
    return [
        F.coalesce(F.col("source").cast("string"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("lang"),
        topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
    ]


def raked(cells: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Adds ``weight`` to cells so that its sums match the target of every dimension.

    ``cells`` has the dimensions, tokens and a column ``target_<dimension>``
    for each, the wanted share of the cell's value.  Stops when every share is
    within ``TOLERANCE`` of its target, relative to it, or after ``sweeps``.
    """
    total = F.sum("weight").over(Window.partitionBy(F.lit(0)))
    cells = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0))))
    for _ in range(sweeps):
        for name in DIMENSIONS:
            own = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.col("weight") * F.col(f"target_{name}") / own)
        cells = saved(cells)
        off = [
            F.abs(F.sum("weight").over(Window.partitionBy(name)) / total / F.col(f"target_{name}") - 1) for name in DIMENSIONS
        ]
        if (cells.select(F.greatest(*off).alias("off")).agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return cells


def cell_rates(parts: DataFrame, targets: dict[str, dict[str, float]], keep: float) -> DataFrame:
    """The drawing probability of every cell that has tokens."""
    cells = parts.groupBy(DIMENSIONS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    every = Window.partitionBy(F.lit(0))
    for name in DIMENSIONS:
        if name in targets:
            wanted = F.coalesce(F.create_map(*[F.lit(x) for kv in targets[name].items() for x in kv])[F.col(name)], F.lit(0.0))
        else:
            wanted = F.pow(F.sum("tokens").over(Window.partitionBy(name)), F.lit(EVENNESS))
        cells = cells.withColumn(f"target_{name}", wanted)
        # The sum over distinct values, each spread over its cells by their number.
        spread = F.col(f"target_{name}") / F.count("*").over(Window.partitionBy(name))
        cells = cells.withColumn("_part", spread).withColumn(f"target_{name}", F.col(f"target_{name}") / F.sum("_part").over(every)).drop("_part")
    cells = raked(saved(cells.filter(" and ".join(f"target_{name} > 0" for name in DIMENSIONS))))
    cells = cells.withColumn("ratio", F.col("weight") / F.col("tokens"))
    low, high, tokens = cells.agg(1 / F.max("ratio"), 1 / F.min("ratio"), F.sum("tokens")).first()
    if tokens is None:
        return cells.withColumn("probability", F.lit(0.0))
    for _ in range(3):
        steps = [low * (high / low) ** (i / 20) for i in range(21)]
        sums = cells.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("ratio") * s)) for s in steps]).first()
        at = next((i for i, s in enumerate(sums) if s >= keep * tokens), 20)
        low, high = steps[max(0, at - 1)], steps[at]
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("ratio") * high))


def mix_sources(
    documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, seed: int = 11
) -> DataFrame:
    """Draws documents so that their tokens follow the target shares.

    ``documents`` needs doc_id, text, source and lang.  ``targets`` may give
    the wanted share per value of source, lang or topic; a value it leaves out
    gets none, and a dimension it leaves out gets the present shares made more
    even.  About ``keep`` of all tokens are drawn; a cell that is drawn whole
    cannot grow further.  Null sources and languages count as ``unknown``.

    Returns one row per document: doc_id, source, lang, topic, tokens (words),
    weight (fitted share of its cell over present share), probability and
    sampled.  Texts without words have probability 0.
    """
    parts = saved(documents.select("doc_id", *described(documents)))
    cells = cell_rates(parts, targets or {}, keep)
    every = Window.partitionBy(F.lit(0))
    rates = cells.select(*DIMENSIONS, (F.col("ratio") * F.sum("tokens").over(every)).alias("weight"), "probability")
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return (
        parts.join(broadcast_if_small(rates), DIMENSIONS, "left")
        .withColumn("probability", probability)
        .select("doc_id", *DIMENSIONS, "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), "probability", drawn(seed).alias("sampled"))
    )


def drawn(seed: int, probability: str = "probability") -> Column:
    """Whether a document is drawn at its probability; the same in every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30) < F.col(probability)


def select_mixed(
    documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, seed: int = 11
) -> DataFrame:
    """The documents that :func:`mix_sources` draws, with all their columns."""
    parts = saved(documents.select("doc_id", *described(documents)))
    mark = "_"
    while any(c.startswith(mark) for c in documents.columns):
        mark += "_"
    rates = cell_rates(parts, targets or {}, keep).select(*[F.col(c).alias(mark + c) for c in [*DIMENSIONS, "probability"]])
    *own, tokens = described(documents)
    same = [value == F.col(mark + name) for value, name in zip(own, DIMENSIONS, strict=True)]
    chosen = documents.join(broadcast_if_small(rates), same).filter((tokens > 0) & drawn(seed, mark + "probability"))
    return chosen.select(*[F.col(f"`{c}`") for c in documents.columns])
