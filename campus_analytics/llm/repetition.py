"""Quality rules on repetition and symbols.

A text fails where much of it stands in repeated runs of words or repeated
lines. Runs of several lengths and lines are compared by hashes, for all texts of
a batch together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.words import Words, measured, mix

BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_WORDS_PCT = 20
# Largest share of a text's word characters that may lie in repeated runs of so many words.
MAX_RUN_SHARE = {5: 0.20, 7: 0.17, 10: 0.14}
MAX_LINE_SHARE = 0.30
MAX_SYMBOLS_PER_WORD = 0.40

_CONTINUED = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, n_repeat_words long, "
    + ", ".join(f"run_chars_{n} long" for n in MAX_RUN_SHARE)
)


def _repeated_lines(words: Words, chars_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word that equal an earlier line of it, and the characters of those.

    A line's hash is the sum of one value for each byte and its place in the line.
    """
    data = words.data[:words.text_start[-1]]
    # Every text is followed by a line feed, so each line has one.
    after = np.flatnonzero(data == 0x0A) + 1
    start = np.append(0, after)[:-1]
    place = np.arange(len(data)) - np.repeat(start, after - start)
    value = np.add.reduceat(mix((place.astype(np.uint64) << np.uint64(8)) + data), start) if len(data) else np.zeros(0, np.uint64)
    has_word = np.searchsorted(words.start, after) > np.searchsorted(words.start, start)
    start, after, value = start[has_word], after[has_word], value[has_word]
    text = np.searchsorted(words.text_start, start, side="right") - 1
    order = np.lexsort((value, text))
    again = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    repeated = order[1:][again]
    n_lines, n_chars = np.zeros((2, len(words.counts)), np.int64)
    np.add.at(n_lines, text[repeated], 1)
    np.add.at(n_chars, text[repeated], chars_before[after[repeated] - 1] - chars_before[start[repeated]])
    return n_lines, n_chars


def _repeats(words: Words, n: int, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of ``n`` words found twice or more in their text, and the words in them.

    ``among`` limits the search to these starts: a repeated run begins with a repeated shorter run.
    """
    at, value = words.windows(n)
    if among is not None:
        kept = np.isin(at, among, assume_unique=True)
        at, value = at[kept], value[kept]
    key = value ^ mix(words.text_of_word()[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return at[twice], words.covered(at[twice], n)


def _measure(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    letters = words.is_word & ~_CONTINUED[words.data]
    chars_before = np.concatenate([[0], np.cumsum(letters)])
    chars = chars_before[words.end] - chars_before[words.start]
    lines, line_chars = _repeated_lines(words, np.concatenate([[0], np.cumsum(~_CONTINUED[words.data])]))
    starts, covered = _repeats(words, BASE_WINDOW, None)
    columns = [
        words.counts, words.per_text(chars), words.per_text_bytes(_SYMBOL[words.data]), lines, line_chars,
        words.per_text(covered),
    ]
    for n in MAX_RUN_SHARE:
        if n != BASE_WINDOW:
            starts, covered = _repeats(words, n, starts)
        columns.append(words.per_text(chars * covered))
    names = [column.split()[0] for column in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def judge_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict per row of ``docs``.

    Words are runs of characters other than white space. A null or empty text
    has no words and fails; repeated rows are judged alike, each in its own row;
    other columns are not read. Returns the id, the measures, ``base_failed``
    (too few words, or too many in repeated runs of five) and ``kept``.
    """
    measures = measured(F.col(text_column), _measure, MEASURES)
    judged = docs.select(F.col(id_column), measures.alias("m")).select(id_column, "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PCT * F.col("n_words")
    )
    within = [F.col(f"run_chars_{n}") <= share * F.col("word_chars") for n, share in MAX_RUN_SHARE.items()]
    within += [
        F.col("dup_line_chars") <= MAX_LINE_SHARE * (F.col("word_chars") + F.col("n_words")),
        F.col("n_symbols") <= MAX_SYMBOLS_PER_WORD * F.col("n_words"),
    ]
    kept = ~F.col("base_failed")
    for rule in within:
        kept = kept & rule
    return judged.withColumn("base_failed", failed).withColumn("kept", kept)
