"""From raw documents to training data: five stages, each written as Parquet and read by the next.

Every stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns documents with the same columns; the last one adds the
token ids. Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm import decontamination, near_duplicates, pseudonyms, quality, queries
from campus_analytics.sources.tables import read_table
from campus_analytics.workspace import new_run_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model scores high enough; it learns from the labels not held out."""
    labels = read_table(spark, tables_dir, "labels")
    model = quality.train(docs, labels.where(~queries.is_held_out(F.col("doc_id"))))
    score = "_quality_score"
    scored = docs.withColumn(score, quality.quality_score(F.col("text"), model))
    return scored.where(F.col(score) >= quality.GOOD_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages they share with benchmark items."""
    return _with_length(decontamination.remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return _with_length(pseudonyms.pseudonymize(docs, queries.PSEUDONYM_KEY))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with ``token_ids``, and whether these decode to the text exactly."""
    tokenizer, encoded = queries.multilingual_tokenizer(spark), "_encoded"
    with_ids = docs.withColumn(encoded, tokenizer.encode_checked(F.col("text")))
    return with_ids.withColumns({n: F.col(f"{encoded}.{n}") for n in ("token_ids", "decodes_exactly")}).drop(encoded)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
