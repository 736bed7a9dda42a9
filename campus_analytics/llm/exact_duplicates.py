"""Exact copies of texts, found through an index of the digests of earlier documents.

The index is cut into shards of bounded size. In each, a minimal perfect hash gives
every digest a slot of its own, without gaps: digests that are alone at their place
of a bit table take it, the others go on to the next table, and the slot is the
number of places taken before. A slot holds the full digest and the id of the
document that stays. A digest is known if the slot it hashes to holds the same 32
bytes; all others form groups of their own.

Copies are counted per digest before anything is looked up, so a text that a third
of all documents share weighs one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.components import saved
from campus_analytics.llm.lookups import look_up
from campus_analytics.llm.words import mix

SHARD_DIGESTS = 1 << 13
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INDEX = "shard long, shards long, taken binary, digests binary, winners binary"
_JUDGED = "digest binary, first_doc long, first_row long, size long, winner long"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space are single spaces; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def sign(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` and a ``row`` number of its own for every document, saved."""
    return saved(docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_digest(F.col(text_column)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ))


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    value = np.full(len(digests), level, np.uint64)
    for lane in digests.T:
        value = mix(value * _STEP + lane)
    return (value % np.uint64(size)).astype(np.int64)


def _tables(digests: np.ndarray) -> list[np.ndarray]:
    """Bit tables of the minimal perfect hash of distinct ``digests``."""
    tables = []
    while len(digests):
        size = 2 * len(digests)
        place = _places(digests, len(tables), size)
        tables.append(np.bincount(place, minlength=size) == 1)
        digests = digests[~tables[-1][place]]
    return tables


def _unpack(taken: np.ndarray, n_digests: int) -> list[np.ndarray]:
    """The bit tables again from all their bits in a row; each is twice as long as digests were left."""
    tables, at = [], 0
    while n_digests:
        tables.append(taken[at:at + 2 * n_digests])
        at += 2 * n_digests
        n_digests -= int(tables[-1].sum())
    return tables


def _slots(tables: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of every digest; one that was not hashed may get any slot, or -1."""
    slots, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, taken in enumerate(tables):
        place = _places(digests[left], level, len(taken))
        rank = np.cumsum(taken)
        hit = taken[place]
        slots[left[hit]] = before + rank[place[hit]] - 1
        left, before = left[~hit], before + int(rank[-1])
    return slots


def _lanes(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _build_shard(table: pa.Table) -> pa.Table:
    digests, winners = _lanes(table["digest"]), table["winner"].to_numpy()
    tables = _tables(digests)
    order = np.argsort(_slots(tables, digests))
    made = {
        "taken": np.packbits(np.concatenate(tables)), "digests": digests[order], "winners": winners[order],
    }
    return pa.table(
        {"shard": table["shard"][:1], "shards": table["shards"][:1]}
        | {name: pa.array([value.tobytes()], pa.binary()) for name, value in made.items()}
    )


def _ask_shard(asked: pa.Table, index: pa.Table) -> pa.Table:
    winner, known = np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    if len(asked) and len(index):
        taken, digests, winners = (np.frombuffer(index[c][0].as_py(), np.uint8) for c in ("taken", "digests", "winners"))
        digests, winners = digests.view(np.uint64).reshape(-1, 4), winners.view(np.int64)
        wanted = _lanes(asked["digest"])
        slots = _slots(_unpack(np.unpackbits(taken).astype(bool), len(winners)), wanted)
        known = (slots >= 0) & (digests[slots] == wanted).all(axis=1)
        winner = winners[slots]
    return asked.select(["digest", "first_doc", "first_row", "size"]).append_column(
        "winner", pa.array(winner, pa.int64(), mask=~known)
    )


def index_of(signed: DataFrame) -> DataFrame:
    """One row per shard of the index of signed documents; write it as a table to judge later deliveries with it.

    Of equal texts the smallest id is held. Rows without an id are left out.
    """
    shards = F.lit(signed.count() // SHARD_DIGESTS + 1).cast("long")
    winners = signed.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("winner"))
    placed = winners.withColumn("shards", shards).withColumn("shard", F.pmod(F.xxhash64("digest"), "shards"))
    return placed.groupBy("shard").applyInArrow(_build_shard, _INDEX)


def judge_copies(signed: DataFrame, index: DataFrame) -> DataFrame:
    """For every signed document the one that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (signed documents with that text), ``kept``
    and ``digest``. A text of the index keeps the document named there, which may be one of
    ``signed``; of other equal texts the smallest id stays. Null ids come last and, alone with
    their text, have no ``keep_id``. Of rows equal in id and text one is kept.
    """
    shards = index.agg(F.max("shards")).first()[0] or 1
    # A small index may be asked for many texts; each part of them meets its own copy of the shard.
    parts = F.lit(signed.count() // (shards * SHARD_DIGESTS) + 1)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    asked = signed.groupBy("digest").agg(first, F.count("*").alias("size")).select(
        "digest", F.col("first.doc_id").alias("first_doc"), F.col("first.row").alias("first_row"), "size",
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), F.pmod(F.hash("digest"), parts).cast("long").alias("part"),
    )
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))
    groups = saved(
        asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part"))
        .applyInArrow(lambda left, right: _ask_shard(left, right), _JUDGED)
    )
    found = look_up(signed, groups.withColumn("group_size", F.col("size")), "digest", "row")
    new_or_held = F.col("winner").isNull() | F.col("winner").eqNullSafe(F.col("first_doc"))
    return found.select(
        "doc_id",
        F.coalesce("winner", "first_doc").alias("keep_id"),
        "group_size",
        ((F.col("row") == F.col("first_row")) & new_or_held).alias("kept"),
        "digest",
    )
