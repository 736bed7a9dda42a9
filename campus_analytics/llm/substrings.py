"""Removal of passages that an earlier document already holds.

Seed and extend: every run of ``window`` words picks as its seed the smallest
hash among the shorter runs inside it, so equal passages pick equal seeds
(winnowing). Documents are joined on their seeds. Around each seed that two
documents share, the match is extended both ways to all runs holding the seed,
and those found in an earlier document are kept. Overlapping runs make up the
maximal repeats, none of which is shorter than ``window``.

Documents are dealt out in blocks of bounded size. What a block asks of the
others is packed into arrays and holds each hash once, so a passage copied into
a third of all documents weighs one entry per block, and no pair of documents is
ever formed. Runs are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.words import Words

WINDOW_WORDS = 13
SEED_WORDS = 5
BLOCK_BYTES = 4 << 20
_LAST_ID = np.iinfo(np.int64).max
_ASKED = "bucket long, block long, hashes binary, first_docs binary"
_ANSWERED = "block long, hashes binary"


class _Block:
    """One block's texts in the order of their ids, and the runs of words in them."""

    def __init__(self, table: pa.Table, window: int):
        order = np.argsort(table["doc_id"].fill_null(_LAST_ID).to_numpy(), kind="stable")
        self.table = table.take(order)
        self.ids = self.table["doc_id"].fill_null(_LAST_ID).to_numpy()
        self.words = Words(self.table["text"].combine_chunks())
        self.window = window
        self.starts, self.runs = self.words.windows(window)
        self.run_ids = self.ids[self.words.text_of_word()[self.starts]]

    def seeds(self) -> np.ndarray:
        """The seed of every run."""
        short = np.zeros(len(self.words), np.uint64)
        at, value = self.words.windows(SEED_WORDS)
        short[at] = value
        span = self.window - SEED_WORDS + 1
        smallest = short[self.starts].copy()
        for k in range(1, span):
            np.minimum(smallest, short[self.starts + k], out=smallest)
        return smallest

    def in_earlier_text(self, values: np.ndarray) -> np.ndarray:
        """Whether each run's value also stands in a text of this block with a smaller id."""
        _, first, which = np.unique(values, return_index=True, return_inverse=True)
        return self.run_ids[first][which] < self.run_ids

    def in_two_texts(self, values: np.ndarray) -> np.ndarray:
        """Whether each run's value stands in more than one text of this block."""
        distinct, which = np.unique(values, return_inverse=True)
        text = self.words.text_of_word()[self.starts]
        low, high = np.full(len(distinct), len(self.ids)), np.full(len(distinct), -1)
        np.minimum.at(low, which, text)
        np.maximum.at(high, which, text)
        return (low < high)[which]


def _ask(block: int, n_buckets: int, hashes: np.ndarray, first_docs: np.ndarray | None = None) -> pa.Table:
    """One row per bucket of the sorted distinct ``hashes``; a bucket holds a range of hash values."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    present, start = np.unique(bucket, return_index=True)
    end = np.append(start[1:], len(hashes))
    docs = [None if first_docs is None else first_docs[a:b].tobytes() for a, b in zip(start, end)]
    return pa.table({
        "bucket": pa.array(present, pa.int64()),
        "block": pa.array(np.full(len(present), block), pa.int64()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(start, end)], pa.binary()),
        "first_docs": pa.array(docs, pa.binary()),
    })


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _answer(table: pa.Table) -> pa.Table:
    """Which of the hashes that each block sent to this bucket are wanted by it.

    Without documents, those that another block sent as well; with documents,
    those that another block found in an earlier document.
    """
    hashes = _joined(table["hashes"], np.uint64)
    sizes = [len(h.as_py()) // 8 for h in table["hashes"]]
    row = np.repeat(np.arange(len(sizes)), sizes)
    if table["first_docs"].null_count:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        wanted = np.append(same, False) | np.insert(same, 0, False)
    else:
        docs = _joined(table["first_docs"], np.int64)
        order = np.lexsort((docs, hashes))
        first = np.insert(hashes[order][1:] != hashes[order][:-1], 0, True)
        earliest = docs[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        wanted = earliest < docs[order]
    hit = np.sort(order[wanted])
    present, start = np.unique(row[hit], return_index=True)
    end = np.append(start[1:], len(hit))
    return pa.table({
        "block": table["block"].take(pa.array(present)),
        "hashes": pa.array([hashes[hit[a:b]].tobytes() for a, b in zip(start, end)], pa.binary()),
    })


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Each document without the words covered by a run that a document with a smaller id holds too.

    Words are runs of characters other than white space. Runs are judged on the
    texts as they came. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the kept words joined by single spaces. A null text has no words; a null id
    counts as larger than all others; rows with one id don't repeat each other
    for this purpose; other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // BLOCK_BYTES + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).groupBy("block")

    def ask_for_seeds(table: pa.Table) -> pa.Table:
        seeds = np.unique(_Block(table, window).seeds())
        return _ask(table["block"][0].as_py(), n_blocks, seeds)

    def ask_for_runs(table: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(table, window)
        seeds = block.seeds()
        joined = np.isin(seeds, _joined(shared["hashes"], np.uint64)) | block.in_two_texts(seeds)
        runs, first = np.unique(block.runs[joined], return_index=True)
        return _ask(table["block"][0].as_py(), n_blocks, runs, block.run_ids[joined][first])

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        block = _Block(table, window)
        repeated = np.isin(block.runs, _joined(earlier["hashes"], np.uint64)) | block.in_earlier_text(block.runs)
        removed = block.words.covered(block.starts[repeated], window)
        return pa.table({
            "doc_id": block.table["doc_id"],
            "n_words": pa.array(block.words.counts, pa.int64()),
            "n_removed": pa.array(block.words.per_text(removed), pa.int64()),
            "text": block.words.text_of(~removed),
        })

    shared = blocks.applyInArrow(ask_for_seeds, _ASKED).groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    asked = blocks.cogroup(shared.groupBy("block")).applyInArrow(ask_for_runs, _ASKED)
    earlier = asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )
