"""What conversations share: the trie of their turns.

Every distinct sequence of first turns is a node. Conversations are inserted batch by
batch into z-fast tries: a chain of nodes without branches is one edge, stored under
the hash of its handle, the prefix whose length has the most trailing zeros on that
edge. A conversation finds its exit node by a binary search over such lengths, in as
many look-ups as its number of turns has bits. A trie that has grown to ``TRIE_NODES``
edges is expanded into its nodes and a new one begun, so a task's memory is bounded;
nodes of different tries are then merged by the hash of their prefix.

What a node needs of its whole subtree is summed along conversations: each node belongs
to its smallest member, whose nodes are a chain down to its end, so a chain adds its sum
once to every node above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.llm.components import saved
from campus_analytics.llm.lookups import look_up

TRIE_NODES = 100_000
_HASH_BYTES = 16
_NODES = pa.schema([
    ("prefix", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("n_chars", pa.int64()),
    ("n_convs", pa.int64()), ("conv_id", pa.int64()),
])
_NODES_DDL = "prefix binary, parent binary, depth long, n_chars long, n_convs long, conv_id long"


class _Edge:
    """Nodes ``top + 1`` to ``end`` of the path of ``prefixes``; only the last one branches or ends conversations."""

    __slots__ = ("prefixes", "n_chars", "top", "end", "above", "below", "n_convs", "conv_id")

    def __init__(self, prefixes: list[bytes], n_chars: list[int], top: int, end: int, above: _Edge | None):
        self.prefixes, self.n_chars, self.top, self.end, self.above = prefixes, n_chars, top, end, above
        self.below: dict[bytes, _Edge] = {}
        self.n_convs, self.conv_id = 0, None

    def add(self, n_convs: int, conv_id: int) -> None:
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


def _fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zeros."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Compacted trie of paths, each given as the hashes of all its prefixes, the empty one first."""

    def __init__(self):
        self.root: _Edge | None = None
        self.handles: dict[bytes, _Edge] = {}

    def __len__(self) -> int:
        return len(self.handles)

    def _store(self, edge: _Edge) -> None:
        self.handles[edge.prefixes[_fattest(edge.top, edge.end)]] = edge

    def exit_edge(self, prefixes: list[bytes]) -> tuple[_Edge, int]:
        """The edge on which a path leaves the trie or ends, and the depth of the last node they share."""
        edge, low, high = self.root, 0, len(prefixes) - 1
        while low < high:
            depth = _fattest(low, high)
            found = self.handles.get(prefixes[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(prefixes) and found.prefixes[found.end] == prefixes[found.end]:
                edge, low = found, found.end
            else:
                edge, low = found, depth
                break
        else:
            edge = edge.below.get(prefixes[edge.end + 1], edge) if edge.end + 1 < len(prefixes) else edge
        if edge.end < len(prefixes) and edge.prefixes[edge.end] == prefixes[edge.end]:
            return edge, edge.end
        low, high = max(low, edge.top), min(edge.end, len(prefixes)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if edge.prefixes[middle] == prefixes[middle] else (low, middle - 1)
        return edge, low

    def insert(self, prefixes: list[bytes], n_chars: list[int], conv_id: int) -> None:
        if self.root is None:
            self.root = _Edge(prefixes, n_chars, -1, 0, None)
        edge, shared = self.exit_edge(prefixes)
        if shared < edge.end:
            upper = _Edge(edge.prefixes, edge.n_chars, edge.top, shared, edge.above)
            edge.above.below[edge.prefixes[edge.top + 1]] = upper
            upper.below[edge.prefixes[shared + 1]] = edge
            edge.above, edge.top = upper, shared
            # One of the two has the handle that the whole edge had.
            self._store(upper)
            self._store(edge)
            edge = upper
        if shared < len(prefixes) - 1:
            lower = _Edge(prefixes, n_chars, shared, len(prefixes) - 1, edge)
            edge.below[prefixes[shared + 1]] = lower
            self._store(lower)
            edge = lower
        edge.add(1, conv_id)

    def expand(self) -> pa.RecordBatch:
        """Every node with the number and the smallest id of the conversations that start with it."""
        rows = []
        edges = [*self.handles.values(), self.root] if self.root else []
        for edge in sorted(edges, key=lambda e: -e.end):
            if edge.above:
                edge.above.add(edge.n_convs, edge.conv_id)
            for depth in range(edge.top + 1, edge.end + 1):
                parent = edge.prefixes[depth - 1] if depth else None
                rows.append((edge.prefixes[depth], parent, depth, edge.n_chars[depth], edge.n_convs, edge.conv_id))
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), _NODES.types)] if rows
            else [pa.array([], kind) for kind in _NODES.types], schema=_NODES
        )


def turn_paths(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: a 16-byte digest and the number of characters of each, in order.

    A null turn number comes first, equal ones in the order of their digests; a null role
    or text is empty. Rows without a conversation are left out. One conversation's digests
    must fit in a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(
        F.col(turn_column).isNotNull().alias("numbered"), F.col(turn_column).alias("turn"),
        F.unhex(F.md5(content)).alias("digest"), F.length(text).cast("long").alias("n_chars"),
    )
    grouped = turns.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("conv_id"))
    digests = F.transform(F.array_sort("turns"), lambda t: F.struct(t["digest"].alias("digest"), t["n_chars"].alias("n_chars")))
    return grouped.agg(F.collect_list(turn).alias("turns")).select("conv_id", digests.alias("turns"))


def _prefixes(digests: pa.Array) -> pa.Array:
    """Hash of each prefix of a path, the empty one first."""
    def chain(path: list[bytes]) -> list[bytes]:
        out = [b""]
        for digest in path:
            out.append(hashlib.blake2b(out[-1] + digest, digest_size=_HASH_BYTES).digest())
        return out

    return pa.array([chain(path) for path in digests.to_pylist()], pa.list_(pa.binary()))


def _expanded_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for conv_id, prefixes, n_chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "prefixes", "n_chars"))):
            trie.insert(prefixes, n_chars, conv_id)
            if len(trie) >= TRIE_NODES:
                yield trie.expand()
                trie = ZFastTrie()
    yield trie.expand()


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with the ids of one prefix joined by commas, as far as a batch holds them."""
    for batch in batches:
        runs: list[list] = []
        for prefix, conv_id in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
            if not runs or runs[-1][0] != prefix:
                runs.append([prefix, conv_id, []])
            runs[-1][2].append(str(conv_id))
        yield pa.RecordBatch.from_pydict({
            "prefix": pa.array([r[0] for r in runs], pa.binary()), "first": pa.array([r[1] for r in runs], pa.int64()),
            "ids": pa.array([",".join(r[2]) for r in runs], pa.string()),
        })


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's ids from its sorted pieces, which may go on over many batches."""
    now, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist()):
            if prefix == now:
                digest.update(b",")
            else:
                done.append((now, digest))
                now, digest = prefix, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    yield _digests([(now, digest)])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    done = [(prefix, digest.hexdigest()) for prefix, digest in done if digest]
    return pa.RecordBatch.from_pydict({
        "prefix": pa.array([p for p, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string()),
    })


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the ids of all conversations that end at a prefix; frequent prefixes are joined in several tasks."""
    ends = paths.select(F.element_at("prefixes", -1).alias("prefix"), "conv_id")
    order = ["prefix", "conv_id"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "prefix binary, first long, ids string"
    )
    return pieces.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(
        _hashed_ids, "prefix binary, ends_sha256 string"
    )


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id``, distinct, and ``turns`` as ``turn_paths`` gives them).

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in the subtree,
    itself included), ``saved_tokens`` (characters that storing each node of the subtree once
    saves) and ``ends_sha256`` (of the ids, in order and joined by commas, of the conversations
    that end here). Conversations without turns end at the root; no conversations, no nodes.
    """
    paths = saved(conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.arrow_udf(_prefixes, "array<binary>")("turns.digest").alias("prefixes"),
        F.concat(F.array(F.lit(0).cast("long")), "turns.n_chars").alias("n_chars"),
    ))
    merged = paths.mapInArrow(_expanded_tries, _NODES_DDL).groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("n_chars").alias("n_chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
    )
    merged = saved(merged)
    children = merged.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    chain = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = saved(
        merged.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(chain))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("n_chars")).over(chain))
        .withColumn("top", F.min("depth").over(Window.partitionBy("conv_id")) == F.col("depth"))
    )
    above = (
        nodes.where("top and depth > 0").select("conv_id", "depth", "leaves", "saved").join(paths, "conv_id")
        .select(F.explode(F.slice("prefixes", F.lit(1), F.col("depth"))).alias("prefix"), "leaves", "saved")
        .groupBy("prefix").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    parents = nodes.where("n_children > 0").select(
        F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size")
    )
    return (
        look_up(nodes, parents, "parent", "prefix").join(above, "prefix", "left").join(_ends(paths), "prefix", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
