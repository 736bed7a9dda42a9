"""Quality scores of texts, learnt from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.additive_model import AdditiveModel
from campus_analytics.llm.words import Words, measured, mix

# The model is fitted on the driver to at most so many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
GOOD_SCORE = 0.7

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    "digits": (_BYTES >= 0x30) & (_BYTES <= 0x39),
    "stops": np.isin(_BYTES, list(b".,;:")),
    "shouts": np.isin(_BYTES, list(b"!?")),
    "symbols": np.isin(_BYTES, list(b"#*$%&<>=_~^@")),
    "bars": np.isin(_BYTES, list(b"|/\\{}[]")),
    "lines": _BYTES == 0x0A,
    "beyond_ascii": _BYTES >= 0x80,
}


def _distinct_share(words: Words, at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Distinct values per value of each text; 1 for a text without values."""
    text = words.text_of_word()[at]
    keys = value ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    new = np.insert(keys[order][1:] != keys[order][:-1], 0, True)[:len(keys)]
    distinct = np.bincount(text[order], new, len(words.counts))
    total = np.bincount(text, minlength=len(words.counts))
    return np.where(total > 0, distinct / np.maximum(total, 1), 1.0)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, from its characters and words alone."""
    words = Words(texts)
    size = np.maximum(np.diff(words.text_start) - 1, 1)
    count = np.maximum(words.counts, 1)
    length = words.end - words.start
    columns = [words.per_text_bytes(member[words.data]) / size for member in _CLASSES.values()]
    columns += [
        np.log1p(words.counts),
        words.per_text(length) / count,
        words.per_text(length > 15) / count,
        _distinct_share(words, np.arange(len(words)), words.hash),
        _distinct_share(words, *words.windows(3)),
    ]
    return np.stack(columns, axis=1)


def train(docs: DataFrame, labels: DataFrame, label_column: str = "quality") -> AdditiveModel:
    """A model of ``label_column`` from the texts of labelled documents.

    Labels other than 0 and 1, nulls among them, are ignored. Without any label
    every text scores 0.5.
    """
    usable = labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull())
    # The share drawn first is twice what is needed, so that no task sends a full sample of its own.
    in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(max(usable.count(), 1))) < 2 * TRAINING_ROWS
    chosen = (
        usable.where(in_sample).select("doc_id", F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS)
    )
    # The broadcast side has at most TRAINING_ROWS rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    rows = labelled.select("label", measured(F.col("text"), features, "array<double>").alias("features")).toPandas()
    width = len(_CLASSES) + 5
    matrix = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, width))
    return AdditiveModel(matrix, rows["label"].to_numpy(np.float64))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text would be labelled 1; null and empty texts are scored as texts without words."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)), pa.float64())

    return measured(text, score, "double")
