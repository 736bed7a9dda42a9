"""Byte-level byte-pair encoding and decoding.

Texts are cut into pieces by a pattern. The distinct pieces of a batch are
encoded together: pieces of similar length form a padded matrix of token ids in
which every row merges its leftmost pair of smallest rank, round after round.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.words import measured

# How the vocabularies cut a text: contractions, words, numbers and punctuation with at most one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (4, 8, 16, 32, 64, 128)
REMEMBERED_PIECES = 150_000
SLICE_BYTES = 1 << 20  # a text cut into pieces takes many times its size
_NONE = np.int32(2**31 - 1)
_KEY = np.uint64(0x9E3779B97F4A7C15)


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PairTable:
    """Hash table from two neighbouring tokens to the token of their joined bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        rows = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([k for k, _ in rows], np.uint64)
        values = np.array([v for _, v in rows], np.int32)
        self.shift = np.uint64(64 - max(4, (4 * len(rows)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys = np.full(size, 2**64 - 1, np.uint64)
        self.values = np.full(size, _NONE, np.int32)
        slot, self.probes = self._slot(keys), 0
        waiting = np.arange(len(keys))
        while len(waiting):
            # Of the pairs that want one free slot, one gets it; the others try the next slot.
            free = waiting[self.values[slot[waiting]] == _NONE]
            self.keys[slot[free]] = keys[free]
            won = free[self.keys[slot[free]] == keys[free]]
            self.values[slot[won]] = values[won]
            waiting = np.setdiff1d(waiting, won, assume_unique=True)
            slot[waiting] = (slot[waiting] + 1) % size
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _KEY) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joined token, or the largest number if there is none. Padding is -1."""
        keys = left.astype(np.uint64) << np.uint64(32) | (right.astype(np.uint64) & np.uint64(2**32 - 1))
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        open_ = np.flatnonzero((out == _NONE) & (self.values[slot] != _NONE))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            found = self.keys[slot[open_]] == keys[open_]
            out[open_[found]] = self.values[slot[open_[found]]]
            open_ = open_[~found & (self.values[slot[open_]] != _NONE)]
        return out


class _Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Codec:
    """Encodes and decodes texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge all rows of a matrix to their ends; -1 pads each row on the right."""
        out = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            done = best == _NONE
            if done.any():
                out[rows[done], :ids.shape[1]] = ids[done]
                live = ~done
                rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
            if not len(rows):
                return out
            row = np.arange(len(rows))
            ids[row, at] = best
            # Close the gap after the merged pair.
            column = np.arange(ids.shape[1] - 1)
            ids[:, :-1] = np.where(column > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            column = column[:-1]
            ranks[:, :-1] = np.where(column > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ranks[row, at] = self._beside(ids, row, at)
            inner = at > 0
            ranks[row[inner], at[inner] - 1] = self._beside(ids, row[inner], at[inner] - 1)

    def _beside(self, ids: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.pairs.rank(ids[row, at], ids[row, at + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, whose next pair a heap finds in logarithmic time."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        cuts = self.pairs.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        size = [1] * len(ids)
        heap = [(rank, at, 1, 1) for at, rank in enumerate(cuts) if rank != _NONE]
        heapq.heapify(heap)
        starts = list(range(len(ids)))

        def offer(at: int) -> None:
            right = after[at]
            if right < len(ids):
                joined = piece[starts[at]:starts[at] + size[at] + size[right]]
                if (rank := self.ranks.get(joined)) is not None:
                    heapq.heappush(heap, (rank, at, size[at], size[right]))

        while heap:
            rank, at, left_size, right_size = heapq.heappop(heap)
            right = after[at]
            # An entry is out of date once either side has been merged since.
            if size[at] != left_size or right >= len(ids) or size[right] != right_size:
                continue
            ids[at], size[at], size[right], after[at] = rank, left_size + right_size, 0, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(at)
            if before[at] >= 0:
                offer(before[at])
        return np.array([t for t, n in zip(ids, size) if n], np.int32)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has."""
        size = np.array([len(p) for p in pieces], np.int64)
        counts = np.ones(len(pieces), np.int64)
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        made: list[tuple[np.ndarray, np.ndarray]] = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        low = 1
        for width in WIDTHS:
            at = np.flatnonzero((whole < 0) & (size > low) & (size <= width))
            low = width
            if not len(at):
                continue
            data = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in at]), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < size[at][:, None], self.byte_ids[data], np.int32(-1))
            ids = self._merge_rows(ids)
            counts[at] = (ids >= 0).sum(axis=1)
            made.append((at, ids[ids >= 0]))
        for i in np.flatnonzero((whole < 0) & (size > WIDTHS[-1])):
            ids = self._merge_long(pieces[i])
            counts[i] = len(ids)
            made.append((np.array([i]), ids))
        start = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(start[-1], np.int32)
        for at, ids in made:
            out[_ranges(start[at], counts[at])] = ids
        return out, counts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has. A null text has none."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        known, before = self.known, len(self.known)
        found = [self.split(text) if text else [] for text in texts]
        pieces_in = [len(pieces) for pieces in found]
        at = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64, sum(pieces_in))
        new = list(islice(known, before, None))
        if new:
            ids, counts = self._encode_pieces([p.encode("utf-8", "surrogatepass") for p in new])
            self.ids = np.concatenate([self.ids, ids])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(counts)])
        size = self.start[at + 1] - self.start[at]
        total = np.concatenate([[0], np.cumsum(size)])
        ends = total[np.cumsum([0, *pieces_in])]
        return self.ids[_ranges(self.start[at], size)], np.diff(ends)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``size[0]`` numbers, then the same for the next."""
    end = np.cumsum(size)
    return np.repeat(start - (end - size), size) + np.arange(end[-1] if len(end) else 0)


_codecs: dict[str, Codec] = {}


class Tokenizer:
    """Columns of token ids and of decoded bytes, by the rank file at ``path`` on the driver's machine.

    The file, whose size the vocabulary fixes, is broadcast; each Python worker
    builds its tables once. Ids are stored as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self._name = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def _codec(self) -> Codec:
        if self._name not in _codecs:
            _codecs[self._name] = Codec(parse_ranks(self._content.value.decode("ascii").splitlines()))
        return _codecs[self._name]

    def encode(self, text: Column) -> Column:
        """Token ids of a text; a null text has none."""

        def encode(texts: pa.Array) -> pa.Array:
            ids, counts = self._codec().encode(texts.to_pylist())
            return _binary(ids.astype("<u4").tobytes(), counts * 4)

        return measured(text, encode, "binary", SLICE_BYTES)

    def encode_checked(self, text: Column) -> Column:
        """``token_ids`` as by ``encode``, and whether decoding them gave the text back (``decodes_exactly``).

        Both in one Python worker, which holds one set of tables.
        """

        def encode(texts: pa.Array) -> pa.Array:
            codec, column = self._codec(), texts.to_pylist()
            ids, counts = codec.encode(column)
            parts = np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []
            exact = [codec.decode(part) == (one or "").encode() for part, one in zip(parts, column)]
            stored = _binary(ids.astype("<u4").tobytes(), counts * 4)
            return pa.StructArray.from_arrays([stored, pa.array(exact, pa.bool_())], ["token_ids", "decodes_exactly"])

        return measured(text, encode, "token_ids binary, decodes_exactly boolean", SLICE_BYTES)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""

        def decode(rows: pa.Array) -> pa.Array:
            parts = [r or b"" for r in rows.to_pylist()]
            made = [self._codec().decode(np.frombuffer(p, "<u4")) for p in parts]
            return _binary(b"".join(made), np.array([len(m) for m in made], np.int64))

        return measured(ids, decode, "binary", SLICE_BYTES)


def _binary(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; a column already named ``ids_column`` is replaced.

    A null or empty text gets no ids; repeated rows are encoded alike.
    """
    return docs.withColumn(ids_column, tokenizer.encode(F.col(text_column)))
