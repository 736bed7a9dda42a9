"""Stretches of a text that repeat one block of words over and over, and texts without the repeats.

A run has period ``q`` if words ``q`` apart are equal. Periods are taken in octaves.
For the periods from ``c`` to ``2c`` every text is cut into cells of ``c`` words, and
``TILE_CELLS`` cells make a tile, which reaches over its ends by one period. A run
always fills a whole cell, so only cells that equal the words one period later count.
Each tile is solved on its own: at the first and the last boundary of such cells, the
Z-values tell how far the text still equals itself one period on. That gives fragments
of runs, which are then sorted by document and period and stitched where they touch.

Tiles are solved in the task that reads the text, as sending them out would copy it
once per octave; only fragments are shuffled. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.llm.components import saved
from campus_analytics.llm.words import Words, measured, slices

SHORTEST_RUN = 24
LEAST_REPEATS = 3
FIRST_CELL = 8
TILE_CELLS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_SOLVED = "n_words long, fragments array<struct<period:long,start:long,end:long>>, text string"


@lru_cache(maxsize=2)
def _smallest_factors(size: int) -> np.ndarray:
    factor = np.arange(size)
    for prime in range(2, int(size**0.5) + 1):
        if factor[prime] == prime:
            multiples = factor[prime * prime::prime]
            np.minimum(multiples, prime, out=multiples)
    return factor


class _Tiles:
    """The words of a batch of texts, ready to compare any stretch with another one ``shift`` words later."""

    def __init__(self, words: Words):
        self.n = len(words)
        self.power = np.full(self.n + 1, _STEP)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * self.power[:self.n], dtype=np.uint64)])
        self.text = words.text_of_word()
        self.first = words.first
        self.longest = int(words.counts.max(initial=0))

    def same(self, at: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` on equal those ``shift`` words later."""
        here, there = self.sum[at + size] - self.sum[at], self.sum[at + shift + size] - self.sum[at + shift]
        return here * self.power[shift] == there

    def full_cells(self, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and period of each cell that equals the words one period later."""
        window = self.sum[cell:] - self.sum[:-cell]
        at, period = [], []
        if cell == FIRST_CELL:
            for q in range(1, cell):
                starts = np.arange(0, len(window) - q, cell)
                starts = starts[window[starts] * self.power[q] == window[starts + q]]
                at.append(starts)
                period.append(np.full(len(starts), q))
        # Windows one to two cells after a cell's start are those that start in the next cell.
        n = max(len(window) // cell - 1, 0)
        later = window[cell:(n + 1) * cell].reshape(n, cell)
        row, rest = np.nonzero(window[:n * cell:cell, None] * self.power[cell:2 * cell] == later) if n else ([], [])
        tail = np.arange((n + 1) * cell, len(window))
        if n * cell < len(window) and len(tail):
            tail = tail[window[n * cell] * self.power[tail - n * cell] == window[tail]]
            at.append(np.full(len(tail), n * cell))
            period.append(tail - n * cell)
        at = np.concatenate([*at, np.asarray(row, np.int64) * cell]).astype(np.int64)
        period = np.concatenate([*period, np.asarray(rest, np.int64) + cell]).astype(np.int64)
        inside = at + period + cell <= self.first[self.text[at] + 1]
        return at[inside], period[inside]

    def is_power(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the block of one period from ``at`` on itself repeats a shorter block."""
        power, left = np.zeros(len(at), bool), period.copy()
        factors = _smallest_factors(1 << int(period.max(initial=1)).bit_length())
        while len(open_ := np.flatnonzero(left > 1)):
            factor = factors[left[open_]]
            shorter = period[open_] // factor
            power[open_] |= self.same(at[open_], shorter, period[open_] - shorter)
            left[open_] //= factor
        return power

    def z_values(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words after (or before) ``at``, up to ``most``, equal those one period later."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(at - middle if back else at, period, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def fragments(self, cell: int) -> np.ndarray:
        """Text, period, start and end of the stretches that equal the words one period later, tile by tile."""
        at, period = self.full_cells(cell)
        whole = ~self.is_power(at, period)
        at, period = at[whole], period[whole]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        tile = at // (cell * TILE_CELLS)
        follows = (period[1:] == period[:-1]) & (at[1:] == at[:-1] + cell) & (tile[1:] == tile[:-1])
        opens, closes = np.insert(~follows, 0, True)[:len(at)], np.append(~follows, True)[:len(at)]
        start, end, period = at[opens], at[closes] + cell, period[opens]
        text = self.text[start]
        before = self.z_values(start, period, np.minimum(cell, start - self.first[text]), back=True)
        after = self.z_values(end, period, np.minimum(cell, self.first[text + 1] - end - period), back=False)
        start, end = start - before, end + after
        # What ends inside its tile's reach on both sides is a whole run, and may be too short.
        kept = (before == cell) | (after == cell) | (end - start + period >= _least_length(period))
        return np.stack([text, period, start - self.first[text], end - self.first[text]])[:, kept]


def _least_length(period: np.ndarray) -> np.ndarray:
    return np.maximum(SHORTEST_RUN, LEAST_REPEATS * period)


def _solve(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    tiles, cell, found = _Tiles(words), FIRST_CELL, [np.zeros((4, 0), np.int64)]
    while tiles.longest >= max(SHORTEST_RUN, LEAST_REPEATS * cell):
        found.append(tiles.fragments(cell))
        cell *= 2
    text, *fields = np.concatenate(found, axis=1)
    order = np.argsort(text, kind="stable")
    offsets = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(f[order]) for f in fields], fields=list(_FRAGMENT))
    return pa.StructArray.from_arrays(
        [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values),
         words.text_of(np.ones(len(words), bool))],
        ["n_words", "fragments", "text"],
    )


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text that no run holds after its first period."""
    words = Words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(runs.offsets.to_numpy()))
    start, period, length = (runs.flatten().field(name).to_numpy() for name in ("start", "period", "length"))
    return words.text_of(~words.covered(words.first[text] + start + period, length - period))


def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    at, out = 0, []
    for part in slices(texts):
        # Copied, so that the offsets of the part start at 0.
        out.append(_without_repeats(part, pa.concat_arrays([runs.slice(at, len(part))])))
        at += len(part)
    return pa.concat_arrays(out)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs of each ``row`` from fragments that touch."""
    earlier = Window.partitionBy("row", "period").orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)
    runs = (
        fragments.withColumn("reach", reach).withColumn("run", F.sum(opens).over(earlier))
        .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    )
    return runs.where(F.col("length") >= F.greatest(F.lit(SHORTEST_RUN), LEAST_REPEATS * F.col("period")))


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """The periodic runs of every document, and its text without their repeats.

    A run is as long as it can be, has at least 24 words and three periods, and its period is
    the smallest. Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``period`` and ``length``
    in words, in that order) and ``text``: the words outside runs and in the first period of
    one, joined by single spaces. ``keep`` says what to return of that text, such as a digest;
    nothing else of unchanged texts is stored on the way. Words are runs of characters other
    than white space. A null text has none, repeated rows and null ids count as documents of
    their own, other columns are not read. A text of any length is solved whole.
    """
    solved = docs.select(
        F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        measured(F.col(text_column), _solve, _SOLVED).alias("s"),
    )
    periodic = F.size("s.fragments") > 0
    solved = saved(solved.select(
        "doc_id", "row", "s.n_words", "s.fragments",
        F.when(periodic, F.col("s.text")).alias("text"), F.when(~periodic, keep(F.col("s.text"))).alias("kept"),
    ))
    touched = solved.where(F.size("fragments") > 0)
    runs = _stitched(touched.select("row", F.inline("fragments"))).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )
    no_runs = F.array().cast("array<struct<start:long,period:long,length:long>>")
    cut = touched.join(runs, "row", "left").withColumn("runs", F.coalesce("runs", no_runs))
    return solved.where(F.size("fragments") == 0).select("doc_id", "n_words", no_runs.alias("runs"), F.col("kept").alias("text")).union(
        cut.select("doc_id", "n_words", "runs", keep(F.arrow_udf(_collapsed, "string")("text", "runs")).alias("text"))
    )
