"""Words of many texts at once, as numpy arrays.

A batch of texts is joined into one byte buffer and cut by a table of 256
word bytes, so no Python code runs for a single word. Both word alphabets below
take every byte of a multi-byte UTF-8 character as a word byte, which makes
cutting bytes equal to cutting characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BYTES = np.arange(256)
# Everything but white space: [^\x20\x09-\x0D]+
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# Letters, digits and all characters beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
LETTERS = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

# Measuring a text takes some thirty times its size in arrays, and every core of an executor does so.
SLICE_BYTES = 2 << 20
# Rows that Spark hands to Python at once. Its default, 10,000, may be a hundred megabytes of text for every task.
BATCH_ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_LANE = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a batch of texts; a null text has none.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` is a 64-bit
    value per word, and text ``t`` holds the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = SPACED, lower: bool = False):
        parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        raw = np.frombuffer(b"\n".join([*parts, bytes(16)]), np.uint8)
        self.data = _LOWER[raw] if lower else raw
        self.text_start = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)])
        self.is_word = alphabet[self.data]
        self.is_word[self.text_start[-1]:] = False
        edges = np.flatnonzero(np.diff(self.is_word, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.counts = np.diff(self.first)
        self.hash = self._hashes()

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def _hashes(self) -> np.ndarray:
        lanes = np.ndarray((len(self.data) - 7,), "<u8", self.data.tobytes(), strides=(1,))
        size = self.end - self.start
        out = mix((lanes[self.start] & _LANE[np.minimum(size, 8)]) + size.astype(np.uint64) * _STEP)
        at, rest = np.flatnonzero(size > 8), 8
        while len(at):
            lane = lanes[self.start[at] + rest] & _LANE[np.minimum(size[at] - rest, 8)]
            out[at] = mix(out[at] * _STEP + lane)
            rest += 8
            at = at[size[at] > rest]
        return out

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and 64-bit hash of every run of ``n`` words inside one text."""
        if len(self) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        size = len(self) - n + 1
        value = self.hash[:size].copy()
        for k in range(1, n):
            value = value * _STEP + self.hash[k:k + size]
        inside = np.ones(len(self) + 1, bool)
        for k in range(1, n):
            ends = self.first[1:] - k
            # Texts without words at the front end before the first word, where no window starts.
            inside[ends[ends >= 0]] = False
        # A start fewer than n words before the end of its text reaches into the next one.
        at = np.flatnonzero(inside[:size])
        return at, mix(value[at])

    def covered(self, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the runs of ``n`` words at ``starts``."""
        steps = np.zeros(len(self) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + n, -1)
        return np.cumsum(steps[:-1]) > 0

    def text_of(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each text, joined by single spaces."""
        start, size = self.start[kept], (self.end - self.start)[kept] + 1
        end = np.cumsum(size)
        data = self.data[np.repeat(start - (end - size), size) + np.arange(end[-1] if len(end) else 0)]
        data[end - 1] = 0x20
        bounds = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(kept)])[self.first]]
        # Every text but an empty one ends in a space, which goes.
        filled = np.diff(bounds) > 0
        data = np.delete(data, bounds[1:][filled] - 1)
        offsets = bounds - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(
            pa.large_string(), len(self.counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        ).cast(pa.string())

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def per_text_bytes(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(values[:self.text_start[-1]], dtype=np.int64)])
        return total[self.text_start[1:]] - total[self.text_start[:-1]]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``max_bytes``, to bound the arrays made from them."""
    sizes = np.frombuffer(texts.cast(pa.large_binary()).buffers()[1], np.int64)
    ends = sizes[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield texts.slice(at, to - at)
        at = to
    if not len(texts):
        yield texts


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the rows of a batch to ``BATCH_ROWS`` if it is higher."""
    if not 0 < int(spark.conf.get(_ROWS_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_ROWS_SETTING, BATCH_ROWS)


def measured(
    column: Column, measure: Callable[[pa.Array], pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """The struct that ``measure`` makes of each text, computed batch by batch.

    Lowers the session's limit on the rows of a batch to ``BATCH_ROWS`` if it is higher.
    """
    use_small_batches(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        out = pa.concat_arrays([measure(part) for part in slices(texts, slice_bytes)])
        # Workers live on after their task; what Arrow keeps for later batches would add up.
        pa.default_memory_pool().release_unused()
        return out

    # Declared non-deterministic so that a later filter does not make Spark run it twice.
    return F.arrow_udf(run, schema).asNondeterministic()(column)
