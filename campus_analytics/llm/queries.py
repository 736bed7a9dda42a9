"""The operators applied to the tables of a folder.

Each query takes the session and the folder holding ``<table>.parquet``, reads
whole tables and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm import (
    bpe,
    decontamination,
    exact_duplicates,
    licences,
    near_duplicates,
    pseudonyms,
    quality,
    repetition,
    substrings,
    url_filter,
    warc,
)
from campus_analytics.sources.tables import read_table
from campus_analytics.workspace import new_run_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Which parts of the crawl may be used; the longest rule that fits a URL decides.
CRAWL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]
# Whoever has the key can undo pseudonyms. Set PSEUDONYM_KEY to a secret to get the same ones in every run.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def multilingual_tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    """The multilingual vocabulary of the folder named by TOKENIZER_DIR."""
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of what is left of every document without passages of earlier documents."""
    kept = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document's text, judged with an index of the earlier half."""
    signed = exact_duplicates.sign(read_table(spark, tables_dir, "documents"))
    middle = signed.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    index = exact_duplicates.index_of(signed.where(F.col("doc_id") <= F.lit(middle)))
    judged = exact_duplicates.judge_copies(signed, index)
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl rules on the URL of every page."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells, read back after writing and in the order of the capture index."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder, now)
    histories = warc.capture_histories(warc.read_captures(spark, folder))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "range", "place")


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and how many values changed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, PSEUDONYM_KEY, count_column="n_replaced")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return licences.find_licences(read_table(spark, tables_dir, "documents"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokenizer = multilingual_tokenizer(spark)
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_SCORE).cast("int"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of similar documents of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark phrases, and the items these come from."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    items = F.array_sort(F.col("found.items").cast("array<string>"))
    return decontamination.find_benchmark_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "found.n_words",
        decontamination.n_hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def judge_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.judge_repetition(read_table(spark, tables_dir, "documents"))
