"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash banding: texts that agree on all rows of one band are candidates. The
numbers of bands and rows follow from the similarity and the recall wanted.
Texts with equal n-gram sets are one node throughout, however many copies there
are. Candidates are linked to one node of their band, not to each other, and
connected nodes form a family; in each family all pairs are then compared on
their full n-gram sets. Large families are cut into chunks and compared chunk by
chunk in separate tasks, and links are counted there, never written out as pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.components import connected_components, saved
from campus_analytics.llm.lookups import look_up
from campus_analytics.llm.words import LETTERS, Words, measured, mix

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS_PER_BAND = 6
CHUNK_NODES = 1000
# 16 MB. From some 30 million texts with candidates on, more and more of the others pass as well.
FILTER_BITS = 1 << 27
_COLUMNS_AT_ONCE = 2048


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Fewest bands with which a pair of this similarity shares a band with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class _Sets:
    """Distinct n-grams of each text of a batch; texts shorter than an n-gram count as one."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts, LETTERS, lower=True)
        at, value = words.windows(n)
        text = words.text_of_word()[at]
        short = np.flatnonzero((words.counts > 0) & (words.counts < n))
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = words.counts[short] > k
            whole[more] = mix(whole[more] + words.hash[words.first[short[more]] + k])
        text, value = np.append(text, short), np.append(value, whole)
        order = np.lexsort((value, text))
        text, value = text[order], value[order]
        new = np.insert((text[1:] != text[:-1]) | (value[1:] != value[:-1]), 0, True)[:len(text)]
        self.value, self.text = value[new], text[new]
        self.start = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.filled = np.flatnonzero(np.diff(self.start))

    def keys(self) -> np.ndarray:
        """One 64-bit value per text with n-grams, equal for equal sets."""
        if not len(self.filled):
            return np.zeros(0, np.int64)
        return mix(np.add.reduceat(mix(self.value), self.start[self.filled])).view(np.int64)


def _spread(values: np.ndarray, at: np.ndarray, size: int, kind: pa.DataType) -> pa.Array:
    """``values`` at the places ``at`` of a column of nulls."""
    out = np.zeros(size, np.int64)
    out[at] = values
    missing = np.ones(size, bool)
    missing[at] = False
    return pa.array(out, kind, mask=missing)


def _signatures(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    sets = _Sets(texts, n)
    made = np.zeros((len(texts), bands), np.uint64)
    if len(sets.filled):
        short = (sets.value >> np.uint64(32)).astype(np.uint32)
        random = np.random.default_rng(0).integers(0, 2**32, (bands, rows, 2), np.uint32)
        for band in range(bands):
            key = np.full(len(sets.filled), band, np.uint64)
            for factor, shift in random[band]:
                smallest = np.minimum.reduceat(short * (factor | np.uint32(1)) + shift, sets.start[sets.filled])
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + smallest)
            made[sets.filled, band] = key
    filled = np.zeros(len(texts), np.int64)
    filled[sets.filled] = bands
    offsets = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32)
    values = pa.array(made[sets.filled].ravel().view(np.int64))
    return pa.StructArray.from_arrays(
        [_spread(sets.keys(), sets.filled, len(texts), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)],
        ["node", "bands"],
    )


def _ngrams(texts: pa.Array, n: int) -> pa.Array:
    sets = _Sets(texts, n)
    short = (sets.value >> np.uint64(32)).astype(np.uint32)
    values = [short[a:b].tobytes() for a, b in zip(sets.start[:-1], sets.start[1:])]
    return pa.StructArray.from_arrays(
        [_spread(sets.keys(), sets.filled, len(texts), pa.int64()), pa.array(values, pa.binary())], ["node", "ngrams"]
    )


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets on the left are similar to which on the right."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), size) for side, size in zip((left, right), sizes)]
    values = [np.concatenate(side) for side in (left, right)]
    both = np.intersect1d(*values)
    places = [np.minimum(np.searchsorted(both, v), max(len(both) - 1, 0)) for v in values]
    known = [both[p] == v if len(both) else np.zeros(len(v), bool) for p, v in zip(places, values)]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(both), _COLUMNS_AT_ONCE):
        sides = []
        for k, side in enumerate((left, right)):
            here = known[k] & (places[k] >= low) & (places[k] < low + _COLUMNS_AT_ONCE)
            matrix = np.zeros((len(side), min(_COLUMNS_AT_ONCE, len(both) - low)), np.float32)
            matrix[rows[k][here], places[k][here] - low] = 1
            sides.append(matrix)
        common += sides[0] @ sides[1].T
    return common >= similarity * (sizes[0][:, None] + sizes[1] - common) - 1e-4


def _compare(similarity: float, key: tuple, table: pa.Table) -> pa.Table:
    """Links of each node of one or two chunks, and the smallest node it hangs together with here."""
    _, first, second = (k.as_py() for k in key)
    chunk, node, copies = (table[c].to_numpy() for c in ("chunk", "node", "copies"))
    sets = [np.frombuffer(s, np.uint32) for s in table["ngrams"].to_pylist()]
    sides = [np.flatnonzero(chunk == c) for c in (first, second)]
    if not all(map(len, sides)):
        return pa.table({name: np.zeros(0, np.int64) for name in ("node", "root", "links")})
    links = _similar(*([sets[i] for i in side] for side in sides), similarity)
    count = np.zeros(len(node), np.int64)
    if first == second:
        np.fill_diagonal(links, False)
    else:
        count[sides[1]] = copies[sides[0]] @ links
    count[sides[0]] = links @ copies[sides[1]]
    root = node.copy()
    a, b = np.nonzero(links)
    a, b = sides[0][a], sides[1][b]
    while True:
        # Both ends of a link take the smaller root until nothing changes.
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if np.array_equal(before, root):
            break
    linked = count > 0
    return pa.table({"node": node[linked], "root": root[linked], "links": count[linked]})


def _likely_among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``node`` is among ``nodes``, and few others, found without a shuffle of ``rows``.

    Each node sets one of ``FILTER_BITS`` bits, so what is broadcast has the same size however many there are.
    """
    number = F.pmod("node", F.lit(FILTER_BITS)) + 1
    part, place = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    parts = nodes.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_part", part).join(F.broadcast(parts), "_part")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY,
    ngram_words: int = NGRAM_WORDS, recall: float = RECALL,
) -> DataFrame:
    """The class and the number of similar documents of every document.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class, which holds all
    documents connected by links) and ``n_links`` (other documents at or above the
    similarity, copies included). Words are runs of letters, digits and non-ASCII
    characters in lower case. Texts without words, nulls among them, link to nothing.
    Rows without an id are left out; repeated rows count as copies; other columns
    are not read.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    return _classes(texts, similarity, ngram_words, recall)


def _classes(texts: DataFrame, similarity: float = SIMILARITY, ngram_words: int = NGRAM_WORDS, recall: float = RECALL) -> DataFrame:
    """The classes of ``texts``, whose ``doc_id`` may be of any type that has an order."""
    bands = bands_for(similarity, recall, ROWS_PER_BAND)

    def signatures(column: pa.Array) -> pa.Array:
        return _signatures(column, ngram_words, bands, ROWS_PER_BAND)

    signed = saved(
        texts.select("doc_id", measured(F.col("text"), signatures, "node long, bands array<long>").alias("s"))
        .select("doc_id", "s.*")
    )
    copies = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))

    banded = signed.where("node is not null").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    families = connected_components(candidates)
    members = families.union(families.select("root", "root").distinct()).toDF("node", "family")
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).withColumn("chunks", F.ceil(F.col("size") / CHUNK_NODES))
    members = saved(
        look_up(members, sizes, "family", "node").join(copies, "node")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    )

    def ngrams(column: pa.Array) -> pa.Array:
        return _ngrams(column, ngram_words)

    sets = texts.select(measured(F.col("text"), ngrams, "node long, ngrams binary").alias("s")).select("s.*")
    compared = (
        # Texts without candidates go before the shuffle, and copies as far as one task holds them.
        _likely_among(sets, members).dropDuplicates(["node"]).join(members, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other"))
        .groupBy("family", "first", "second")
        .applyInArrow(lambda key, table: _compare(similarity, key, table), "node long, root long, links long")
    )
    compared = saved(compared)
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    # Copies share a node, so all that follows is settled per node before it meets the documents.
    nodes = (
        signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
        .join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    nodes = saved(nodes)
    classes = nodes.groupBy("root").agg(F.min("first_doc").alias("class_id"), F.count("*").alias("size"))
    nodes = saved(look_up(nodes, classes, "root", "node").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("size")
    ))
    return look_up(signed.select("doc_id", "node"), nodes, "node", "doc_id").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without all but the first document of each class of near duplicates.

    Every row stands for itself, also without an id or under one that others have: a class keeps
    its row with the smallest id, null last. Of rows equal in id and text one stays.
    """
    key = "_row_key"
    missing = F.col("doc_id").isNull()
    keyed = docs.withColumn(key, F.struct(
        missing.alias("missing"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text")
    ))
    classes = saved(_classes(keyed.select(F.col(key).alias("doc_id"), "text")))
    later = classes.where("class_id != doc_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(later, key, "left_anti")
    repeated = classes.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias("n")).where("n > 1").select(key)
    if not repeated.isEmpty():
        # Only rows that are there several times are moved to find their copies.
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").union(once)
    return kept.drop(key)
