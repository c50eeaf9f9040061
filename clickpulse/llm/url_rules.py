"""Url allow and block rules by a sort-merge range join.

A host written with its labels reversed (``net.example.blog.``) makes a domain
a prefix of all its subdomains, so a rule's host covers one interval of the
sorted hosts.  Hosts and rules are sorted together and swept once per range;
a stack holds the rules whose intervals are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.frames import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sorts after every continuation of a key.
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A to Z lower-cased) and the path of a url.

    The host is what follows the first ``://`` up to a slash, question mark or
    hash sign, and the path what follows that up to a question mark or hash
    sign.  Both are empty when the url is null or has no ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host that lies under a rule's host, all rules that cover it.

    ``hosts`` has distinct hosts; ``rules`` has host, path and verdict.
    Returns host and rules (path, rule, verdict).
    """
    hosts = saved(
        hosts.select("host", host_key(F.col("host")).alias("key"))
        .repartitionByRange("key")
        .withColumn("slot", F.spark_partition_id())
    )
    firsts = [r.first for r in hosts.groupBy("slot").agg(F.min("key").alias("first")).orderBy("slot").collect()]
    bounds = F.array(*[F.lit(f) for f in firsts]) if firsts else F.array().cast("array<string>")

    def slot_of(key: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b <= key))

    hosts = hosts.select(slot_of(F.col("key")).alias("slot"), "key", F.lit(1).alias("kind"), "host")
    opened = rules.select(
        host_key(F.translate("host", UPPER, UPPER.lower())).alias("key"), "host", "path", "verdict"
    ).select(
        F.explode(F.sequence(slot_of(F.col("key")), slot_of(F.concat("key", F.lit(LAST))))).alias("slot"),
        "key",
        F.lit(0).alias("kind"),
        "host",
        "path",
        "verdict",
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict]] = []
        at = None
        for batch in batches:
            found: dict[str, list] = {"host": [], "rules": []}
            for row in batch.to_pylist():
                if row["slot"] != at:
                    at, stack = row["slot"], []
                while stack and not row["key"].startswith(stack[-1][0]):
                    stack.pop()
                if row["kind"] == 0:
                    rule = {"path": row["path"], "rule": row["host"] + row["path"], "verdict": row["verdict"]}
                    stack.append((row["key"], rule))
                elif stack:
                    found["host"].append(row["host"])
                    found["rules"].append([rule for _, rule in stack])
            kind = pa.list_(pa.struct([(n, pa.string()) for n in ("path", "rule", "verdict")]))
            yield pa.record_batch({"host": pa.array(found["host"], pa.string()), "rules": pa.array(found["rules"], kind)})

    return (
        hosts.unionByName(opened, allowMissingColumns=True)
        .repartition("slot")
        .sortWithinPartitions("slot", "key", "kind")
        .mapInArrow(sweep, "host string, rules array<struct<path:string,rule:string,verdict:string>>")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each url.

    ``pages`` needs page_id and url; ``rules`` has host, path and verdict.  A
    rule fits its host and all subdomains when the url's path starts with the
    rule's path.  The rule with the most characters of host and path wins, on
    a tie the one that is later in byte order.  A url without a fitting rule,
    null and unreadable ones included, gets ``default``.  Rules with a null
    field are ignored.

    Returns page_id, host, path, rule and verdict, one row per input row.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    known = rules_by_host(parts.select("host").distinct(), rules)
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return parts.join(known, "host", "left").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
