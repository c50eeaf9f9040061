"""The operators of this package bound to a folder of input tables.

Each job takes ``(spark, data_dir)`` and reads whole tables.  Jobs that need
a tokenizer read ``byte_bpe_50k.json`` from the folder that the environment
variable ``TOKENIZER_DIR`` names, unless given a path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import fingerprints, language_model, mixing, near_texts, near_vectors, packing, quality, repeats, surrogates, toxicity, url_rules
from clickpulse.sources.tables import read_table

# Host, path and verdict of the rules that page urls are judged by.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; tasks get it from here, so only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int) -> Column:
    """True for one in ``parts`` documents, by a checksum of the id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(parts)) == 0, F.lit(False))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs."""
    return near_texts.near_text_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents towards those labelled good, and which are drawn."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.quality_weights(read_table(spark, data_dir, "documents"), good)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawing probabilities that even out sources, languages and topics."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and what was found."""
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), report=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_json(), length=1024, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    documents = read_table(spark, data_dir, "documents")
    scores = language_model.text_scores(documents, documents.filter(~held_out(10)), tokenizer_json())
    return scores.withColumn("held_out", held_out(10))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    scores = toxicity.toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.edit_report(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 words that an earlier one has, as a digest of what is kept."""
    kept = repeats.without_repeats(read_table(spark, data_dir, "documents"), words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
