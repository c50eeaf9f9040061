"""Market-basket jobs: frequent item sets, association rules, item similarity.

A shopper's basket is the set of items they put in their cart or bought.
Baskets are built from distinct (shopper, item) pairs, so a basket holds
at most one entry per catalogue item however many clicks its shopper
made.  Frequent item sets come from Spark's parallel FP-growth
(``pyspark.ml.fpm.FPGrowth``); rules are derived from the frequent sets
with joins.  Item pairs and item similarity both sum products of two items'
entries over shoppers (:func:`item_products`): each task adds up bounded
pieces of its shoppers' products before anything is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import item_of
from clickpulse.functions.sql import item_sql
from clickpulse.operators.ids import dense_ids
from clickpulse.sources.tables import broadcast_if_small, ensure_checkpoint_dir

BASKET_ACTIONS = ["addtocart", "purchase"]


def basket_entries(events: DataFrame) -> DataFrame:
    """Each shopper's carted or bought items, one row per shopper and item."""
    return (
        events.where(
            F.col("userid").isNotNull() & F.col("url").isNotNull() & F.col("action").isin(BASKET_ACTIONS)
        )
        .select("userid", item_of("url").alias("item"))
        .distinct()
    )


def baskets(events: DataFrame) -> DataFrame:
    """One row per shopper with a non-empty basket: userid, items (distinct)."""
    return basket_entries(events).groupBy("userid").agg(F.collect_list("item").alias("items"))


def default_min_support(basket_count: int, share: float = 0.01) -> int:
    """The ceiling of ``share`` of all baskets (at least one)."""
    return max(1, math.ceil(share * basket_count - 1e-9))


def fit_fp_growth(events: DataFrame, min_support: int | None = None, min_confidence: float = 0.3):
    """Fits FP-growth over the baskets; returns (model, basket count, min support).

    ``min_support`` is a number of shoppers.  FP-growth takes a fraction and
    rounds its product with the basket count up, so the fraction is set
    half a shopper below the wanted count.
    """
    ensure_checkpoint_dir(events.sparkSession)
    data = baskets(events).checkpoint(eager=True)
    count = data.count()
    if count == 0:
        return None, 0, min_support or 1
    support = min_support or default_min_support(count)
    model = FPGrowth(
        itemsCol="items",
        minSupport=(support - 0.5) / count,
        minConfidence=min_confidence,
        # Few baskets can hold very many frequent sets, so mining does not follow the size of its input.
        numPartitions=int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).fit(data)
    return model, count, support


_ITEMSETS_SCHEMA = "items array<string>, size int, support bigint"


def frequent_itemsets(events: DataFrame, min_support: int | None = None) -> DataFrame:
    """Every item set held by at least ``min_support`` baskets (default 1 %)."""
    model, _, _ = fit_fp_growth(events, min_support)
    if model is None:
        return events.sparkSession.createDataFrame([], _ITEMSETS_SCHEMA)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    )


def frequent_item_pairs(events: DataFrame, min_support: int | None = None) -> DataFrame:
    """Unordered item pairs held by at least ``min_support`` baskets (default 1 %).

    A pair is never more frequent than its rarer item, so only items that
    reach the support themselves are paired.
    """
    ensure_checkpoint_dir(events.sparkSession)
    held = basket_entries(events).checkpoint(eager=True)
    support = min_support or default_min_support(held.select("userid").distinct().count())
    often = held.groupBy("item").count().where(F.col("count") >= support)
    catalogue = broadcast_if_small(dense_ids(often, "item", "idx"))
    entries = held.join(catalogue, "item").select("userid", "idx", F.lit(1.0).alias("n"))
    pairs = item_products(entries).where((F.col("i") != F.col("j")) & (F.col("dot") >= support))
    named = pairs.join(catalogue.withColumnsRenamed({"idx": "i", "item": "one"}), "i").join(
        catalogue.withColumnsRenamed({"idx": "j", "item": "other"}), "j"
    )
    return named.select(
        F.least("one", "other").alias("item_a"),
        F.greatest("one", "other").alias("item_b"),
        F.col("dot").cast("bigint").alias("support"),
    )


_RULES_SCHEMA = "antecedent array<string>, consequent string, support bigint, confidence double, lift double"


def item_association_rules(
    events: DataFrame, min_support: int | None = None, min_confidence: float = 0.3
) -> DataFrame:
    """Rules 'shoppers who carted these also carted that' with confidence and lift.

    For every frequent set S of two or more items and each member y, the
    rule S - {y} -> y has support = support(S), confidence = support(S) /
    support(S - {y}) and lift = confidence / (support({y}) / baskets).  The
    frequent sets are mined once and checkpointed; each set is exploded
    into its candidate rules, which are joined with the sets on the
    (sorted) antecedent and with the single items on the consequent.
    """
    model, count, _ = fit_fp_growth(events, min_support)
    spark = events.sparkSession
    if model is None:
        return spark.createDataFrame([], _RULES_SCHEMA)
    ensure_checkpoint_dir(spark)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq")).checkpoint(eager=True)
    candidates = (
        sets.where(F.size("items") >= 2)
        .select(F.explode("items").alias("consequent"), "items", F.col("freq").alias("support"))
        .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    )
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_ante"))
    singles = broadcast_if_small(
        sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_cons"))
    )
    confidence = F.col("support") / F.col("_ante")
    return (
        candidates.join(antecedents, "antecedent")
        .withColumn("confidence", confidence.cast("double"))
        .where(F.col("confidence") >= F.lit(min_confidence))
        .join(singles, "consequent")
        .select(
            "antecedent",
            "consequent",
            F.col("support").cast("bigint").alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("_cons") / F.lit(count))).alias("lift"),
        )
    )


# Products a task holds at once while it adds them up.
PRODUCTS_AT_ONCE = 2_000_000


def _summed_products(rows: pd.DataFrame, at_once: int) -> Iterator[pd.DataFrame]:
    """Sums n * n per item pair over whole shoppers' rows, sorted by shopper."""
    shopper = pd.factorize(rows["userid"])[0]
    idx, n = rows["idx"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
    size = np.bincount(shopper)
    partners, first = size[shopper], (np.cumsum(size) - size)[shopper]
    ends = np.cumsum(partners)
    start = 0
    while start < len(rows):
        done = ends[start] - partners[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + at_once, side="right")))
        count = partners[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        nth = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        right = np.repeat(first[start:stop], count) + nth
        once = idx[left] <= idx[right]
        left, right = left[once], right[once]
        products = pd.DataFrame({"i": idx[left], "j": idx[right], "dot": n[left] * n[right]})
        yield products.groupby(["i", "j"], as_index=False, sort=False)["dot"].sum()
        start = stop


def item_products(entries: DataFrame, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each two items, the sum over shoppers of the product of their entries.

    ``entries`` holds (userid, idx, n), one row per shopper and item.  Returns
    (i, j, dot) with i <= j for items that share a shopper.  A task reads its
    shoppers in order and keeps one shopper's rows, one input batch and
    ``at_once`` products at a time, so memory does not grow with the square
    of the catalogue or with the number of shoppers.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["userid"].iloc[-1]
            if waiting and waiting[-1]["userid"].iloc[-1] == last and batch["userid"].iloc[0] == last:
                waiting.append(batch)
                continue
            rows = pd.concat([*waiting, batch], ignore_index=True)
            open_shopper = (rows["userid"] == last).to_numpy()
            yield from _summed_products(rows[~open_shopper], at_once)
            waiting = [rows[open_shopper]]
        if waiting:
            yield from _summed_products(pd.concat(waiting, ignore_index=True), at_once)

    return (
        entries.select("userid", "idx", "n")
        .repartition("userid")
        .sortWithinPartitions("userid")
        .mapInPandas(products, "i int, j int, dot double")
        .groupBy("i", "j")
        .agg(F.sum("dot").alias("dot"))
    )


def item_similarity(events: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the k other items most alike by who viewed them (cosine).

    Items are vectors over shoppers of view counts.  Ranks break ties by the
    other item's name.
    """
    views = (
        events.where((F.col("action") == "view") & F.col("userid").isNotNull() & F.col("url").isNotNull())
        .groupBy("userid", item_of("url").alias("item"))
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    ensure_checkpoint_dir(events.sparkSession)
    views = views.checkpoint(eager=True)
    catalogue = broadcast_if_small(dense_ids(views, "item", "idx"))
    cells = item_products(views.join(catalogue, "item")).checkpoint(eager=True)
    norms = cells.where(F.col("i") == F.col("j")).select(F.col("i").alias("k"), F.col("dot").alias("nn"))
    both_ways = F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    pairs = (
        cells.where((F.col("i") != F.col("j")) & (F.col("dot") > 0))
        .select("dot", F.inline(both_ways))
        .join(norms.withColumnsRenamed({"k": "i", "nn": "ni"}), "i")
        .join(norms.withColumnsRenamed({"k": "j", "nn": "nj"}), "j")
        .withColumn("similarity", F.col("dot") / F.sqrt(F.col("ni") * F.col("nj")))
    )
    named = pairs.join(catalogue.withColumnsRenamed({"idx": "i"}), "i").join(
        catalogue.withColumnsRenamed({"idx": "j", "item": "other_item"}), "j"
    )
    w = Window.partitionBy("item").orderBy(F.desc("similarity"), F.asc("other_item"))
    return (
        named.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("item", "rank", "other_item", "similarity")
    )


ITEM_SIMILARITY_SQL = f"""
WITH v AS (
  SELECT userid, {item_sql()} AS item, count(*)::DOUBLE AS n FROM click_log
  WHERE action = 'view' AND userid IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
dots AS (
  SELECT a.item AS i, b.item AS j, sum(a.n * b.n) AS dot
  FROM v a JOIN v b USING (userid) WHERE a.item <> b.item GROUP BY 1, 2),
norms AS (SELECT item, sum(n * n) AS nn FROM v GROUP BY 1),
sims AS (
  SELECT i, j, dot / sqrt(ni.nn * nj.nn) AS sim
  FROM dots JOIN norms ni ON ni.item = i JOIN norms nj ON nj.item = j WHERE dot > 0)
SELECT i AS item, CAST(rnk AS INTEGER) AS rank, j AS other_item, sim AS similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j ASC) AS rnk FROM sims)
WHERE rnk <= 5
"""
