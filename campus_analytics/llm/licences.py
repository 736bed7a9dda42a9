"""Licences of texts, found by a positional index of rare words.

The index lists at which places of which key phrases a word stands. Of every two
neighbouring words of a text that the index knows, the one that is rarer in the
corpus is looked up. Each phrase lies over the text where all words looked up
inside it agree on its place, and counts if it stands there word for word. As a
phrase has two words or more, one of them is always looked up, so none is missed.
A licence is found where all its key phrases are; its other wording may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.licence_texts import TEMPLATES, Template
from campus_analytics.llm.words import LETTERS, Words, measured, slices

# Phrases that name a licence by themselves.
NAMING_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words of a text judged at a time, which bounds the postings held at once.
STRETCH_WORDS = 1 << 16
FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "licences string, score double"
)


def _hashes(phrase: str) -> np.ndarray:
    return Words(pa.array([phrase]), LETTERS, lower=True).hash


def _document_frequencies(docs: DataFrame, text: str, known: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts holding each of the sorted ``known`` words.

    Every batch is reduced to one row per word before the shuffle; the result
    has as many rows as the licences have words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words = Words(part, LETTERS, lower=True)
                at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                hit = known[at] == words.hash
                pairs = np.unique(words.text_of_word()[hit] * len(known) + at[hit])
                n = np.bincount(pairs % len(known), minlength=len(known))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(np.arange(len(known)), -1)), pa.array(np.append(n, len(part)))], ["word", "n"]
                )

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"]: r["n"] for r in rows}
    return found.get(-1, 0), np.array([found.get(w, 0) for w in range(len(known))])


class PhraseIndex:
    """Where each word stands in a list of phrases of two words or more."""

    def __init__(self, phrases: list[np.ndarray], known: np.ndarray, rarity: np.ndarray):
        """``rarity`` belongs to the sorted words ``known``, which hold those of all phrases."""
        self.size = np.array([len(p) for p in phrases])
        self.begin = np.cumsum(self.size) - self.size
        self.words = np.concatenate(phrases)
        order = np.argsort(self.words, kind="stable")
        self.phrase = np.repeat(np.arange(len(phrases)), self.size)[order]
        self.offset = order - self.begin[self.phrase]
        self.known = np.unique(self.words)
        self.posted = np.append(np.searchsorted(self.words[order], self.known), len(order))
        self.rarity = rarity[np.searchsorted(known, self.known)]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of every place where a phrase stands within one text, in the order of the words."""
        number = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
        rarity = np.where(self.known[number] == words.hash, self.rarity[number], -1.0)
        text = words.text_of_word()
        pair = (text[1:] == text[:-1]) & (rarity[1:] >= 0) & (rarity[:-1] >= 0)
        looked_up = np.zeros(len(words), bool)
        looked_up[:-1] |= pair & (rarity[:-1] >= rarity[1:])
        looked_up[1:] |= pair & (rarity[1:] >= rarity[:-1])
        places, before = np.flatnonzero(looked_up), np.append(0, np.cumsum(looked_up))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for low in range(0, len(words), STRETCH_WORDS):
            high = low + STRETCH_WORDS
            # Phrases that begin in this stretch may end beyond it.
            here = places[slice(*np.searchsorted(places, [low, high + self.size.max()]))]
            phrase, begin = self._agreeing(here, number[here], before, low, min(high, len(words)))
            inside = text[begin] == text[begin + self.size[phrase] - 1]
            found.append(self._verified(words, phrase[inside], begin[inside]))
        return tuple(map(np.concatenate, zip(*found)))

    def _agreeing(self, places, number, before, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Phrases beginning from ``low`` to ``high`` at a place on which all words looked up inside them agree."""
        n = self.posted[number + 1] - self.posted[number]
        posting = np.arange(n.sum()) + np.repeat(self.posted[number] - (np.cumsum(n) - n), n)
        begin, phrase = np.repeat(places, n) - self.offset[posting], self.phrase[posting]
        fits = (begin >= low) & (begin < high) & (begin + self.size[phrase] < len(before))
        both, votes = np.unique(begin[fits] * len(self.size) + phrase[fits], return_counts=True)
        begin, phrase = np.divmod(both, len(self.size))
        agreed = votes == before[begin + self.size[phrase]] - before[begin]
        return phrase[agreed], begin[agreed]

    def _verified(self, words: Words, phrase: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the places at which every word of the phrase stands."""
        k = 0
        same = np.ones(len(phrase), bool)
        while (rest := np.flatnonzero(same & (self.size[phrase] > k))).size:
            same[rest] = words.hash[begin[rest] + k] == self.words[self.begin[phrase[rest]] + k]
            k += 1
        return phrase[same], begin[same]


class _LicenceIndex:
    """The key phrases of all licences in one index, with what is needed to judge a text by them."""

    def __init__(self, docs: DataFrame, text: str, templates: tuple[Template, ...]):
        self.templates = templates
        keys = [[_hashes(phrase) for phrase in t.key_phrases] for t in templates]
        # Phrases of equal words are one; the naming phrases come first.
        phrases = {p.tobytes(): p for p in [*map(_hashes, NAMING_PHRASES), *(p for own in keys for p in own)]}
        wordings = [np.unique(_hashes(" ".join([t.wording, *t.key_phrases]))) for t in templates]
        known = np.unique(np.concatenate([*wordings, *map(_hashes, NAMING_PHRASES)]))
        n_texts, frequency = _document_frequencies(docs, text, known)
        rarity = np.log((n_texts + 2) / (frequency + 1))
        self.phrases = PhraseIndex(list(phrases.values()), known, rarity)
        self.wordings = [(w, rarity[np.searchsorted(known, w)]) for w in wordings]
        number = {p: i for i, p in enumerate(phrases)}
        self.keys = [frozenset(number[p.tobytes()] for p in own) for own in keys]
        self.holders = [[t for t, own in enumerate(self.keys) if p in own] for p in range(len(phrases))]

    def pairs(self, text: np.ndarray, phrase: np.ndarray) -> list[tuple[int, int]]:
        """The distinct pairs of a text and a phrase in it."""
        return [divmod(pair, len(self.holders)) for pair in np.unique(text * len(self.holders) + phrase).tolist()]

    def licences(self, present: set[int]) -> list[int]:
        """Templates of which all key phrases are present, but for those that another one found extends."""
        maybe = {t for p in present for t in self.holders[p]}
        found = [t for t in maybe if self.keys[t] <= present]
        return [t for t in found if not any(self.keys[t] < self.keys[other] for other in found)]

    def share(self, template: int, words: np.ndarray) -> float:
        """Share of a licence's wording among the sorted distinct ``words``, rare ones weighing more."""
        wording, weight = self.wordings[template]
        there = words[np.minimum(np.searchsorted(words, wording), len(words) - 1)] == wording
        return float(weight[there].sum() / weight.sum())


def find_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: tuple[Template, ...] = TEMPLATES
) -> DataFrame:
    """Licence labels per row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case, numbered from 0. ``n_base``, ``first_word`` and ``last_word`` describe the
    places of naming phrases. ``licences`` names the ``templates`` found, and ``labels``
    holds their families and those of the naming phrases. Of key phrases that begin at the same
    word only the longest counts (CC BY-NC 4.0 isn't CC BY-NC), and of licences
    found the ones whose key phrases are all among another's are left out.
    ``score`` is the largest share of a licence's wording present (1 for a naming
    phrase, 0 without labels). A null or empty text has no words and no labels.
    Whole texts are judged, whatever their length. Repeated rows are judged alike;
    other columns are not read.
    """
    index = _LicenceIndex(docs, text_column, templates)
    naming = list(NAMING_PHRASES.values())

    def measure(texts: pa.Array) -> pa.Array:
        words = Words(texts, LETTERS, lower=True)
        text_of, n = words.text_of_word(), len(texts)
        phrase, begin = index.phrases.find(words)

        names = phrase < len(naming)
        text = text_of[begin[names]]
        place = begin[names] - words.first[text]
        count, first, last = np.bincount(text, minlength=n), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        np.minimum.at(first, text, place)
        np.maximum.at(last, text, place)
        base: list[set[str]] = [set() for _ in range(n)]
        for t, p in index.pairs(text, phrase[names]):
            base[t].add(naming[p])

        order = np.lexsort((index.phrases.size[phrase], begin))
        longest = order[np.diff(begin[order], append=-1) != 0]
        present: dict[int, set[int]] = {}
        for t, p in index.pairs(text_of[begin[longest]], phrase[longest]):
            present.setdefault(t, set()).add(p)
        labels, score = [set(b) for b in base], [float(bool(b)) for b in base]
        licences: list[set[str]] = [set() for _ in range(n)]
        for t, phrases in present.items():
            own_words = np.unique(words.hash[words.first[t]:words.first[t + 1]])
            for template in index.licences(phrases):
                labels[t].add(index.templates[template].label)
                licences[t].add(index.templates[template].name)
                score[t] = min(1.0, max(score[t], index.share(template, own_words)))
        none = count == 0
        return pa.StructArray.from_arrays(
            [
                pa.array(words.counts.astype(np.int64)), pa.array(count.astype(np.int64)), pa.array(first, mask=none),
                pa.array(last, mask=none), *(pa.array([",".join(sorted(x)) for x in sets]) for sets in (base, labels, licences)),
                pa.array(score, pa.float64()),
            ],
            [column.split()[0] for column in FOUND.split(", ")],
        )

    return docs.select(F.col(id_column), measured(F.col(text_column), measure, FOUND).alias("m")).select(id_column, "m.*")
