"""Prepares a text corpus for training a language model.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame, which :func:`run` writes as Parquet and reads again
for the next stage.  All but the last keep the columns of the documents.

Run it with ``python corpus_pipeline.py DATA_DIR`` or under ``spark-submit``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.jobs import tokenizer_json
from clickpulse.llm.mixing import select_mixed
from clickpulse.llm.near_texts import near_text_groups
from clickpulse.llm.packing import pack
from clickpulse.llm.quality import select_quality
from clickpulse.llm.surrogates import replace_personal_data
from clickpulse.sources.tables import read_table, scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read unlike those labelled good."""
    return select_quality(docs, read_table(spark, data_dir, "labels").filter("quality = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word runs."""
    dropped = near_text_groups(docs, words=5, percent=80).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data and secrets by surrogates."""
    return replace_personal_data(docs)


def even_out(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that no source, language or topic outweighs the rest."""
    return select_mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("private data", replace_private),
    ("mixing", even_out),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
