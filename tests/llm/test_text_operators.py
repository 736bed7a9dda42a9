"""Operators that judge or encode single texts, against plain Python versions of their definitions."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from campus_analytics.llm import bpe, decontamination, licences, pseudonyms, quality, repetition
from campus_analytics.llm.additive_model import AdditiveModel
from campus_analytics.llm.fm_index import FMIndex
from campus_analytics.llm.licence_texts import FULL_TEXTS, TEMPLATES

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "same line here\nsame line here\n\nother\n other", "é è ü " * 9,
    "x" * 30 + " " + "x" * 31, "nul\x00 and \x85next\x1c", "word " * 3000, "日本語 テキスト 🙂🙂", "#*$%&|<>[] # a b",
]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _frame(spark, texts, **more):
    """Made-up documents with repeated rows and columns named like those of the results."""
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, n_words string, n int")


def test_repetition_measures_match_plain_python(spark):
    found = repetition.judge_repetition(_frame(spark, TEXTS)).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row.doc_id] or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_verdict_on_repetition_matches_plain_python(spark):
    """Made-up texts with more or less repeated lines, runs of words and symbols."""
    draw = random.Random(12)
    texts = list(TEXTS)
    for _ in range(400):
        pool = [" ".join(draw.choices(["a", "é", "日本", "#", "word", *map(str, range(draw.choice([5, 60, 400])))], k=draw.randrange(14)))
                for _ in range(12)]
        texts.append(draw.choice(["\n", "\n", " ", "\r\n"]).join(draw.choices(pool, k=draw.randrange(14))))
    kept = set()
    for row in repetition.judge_repetition(_frame(spark, texts).coalesce(2)).collect():
        words, text = SPACED.findall(texts[row.doc_id] or ""), texts[row.doc_id] or ""
        chars, within = sum(map(len, words)), True
        for n, share in repetition.MAX_RUN_SHARE.items():
            times = collections.Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
            covered = {k for i in range(len(words) - n + 1) if times[tuple(words[i:i + n])] > 1 for k in range(i, i + n)}
            assert row[f"run_chars_{n}"] == sum(len(words[k]) for k in covered)
            within &= row[f"run_chars_{n}"] <= share * chars
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.dup_line_chars == sum(map(len, lines)) - sum(map(len, set(lines)))
        within &= row.dup_line_chars <= repetition.MAX_LINE_SHARE * (chars + len(words))
        within &= len(re.findall(r"[#*$%&|<>]", text)) <= repetition.MAX_SYMBOLS_PER_WORD * len(words)
        assert row.kept == (within and not row.base_failed)
        kept.add(row.kept)
    assert kept == {True, False}


def test_repetition_after_texts_without_words(spark):
    docs = _frame(spark, [None, "", "a b c d e a b c d e"]).coalesce(1)
    assert {r.doc_id: r.n_repeat_words for r in repetition.judge_repetition(docs).collect()} == {0: 0, 1: 0, 2: 10}


def test_repetition_of_an_empty_table(spark):
    assert repetition.judge_repetition(_frame(spark, TEXTS).limit(0)).count() == 0


def test_licences(spark):
    texts = [
        None, "", "Released under the MIT License.", "an apache license and an Apache\nLICENSE, twice",
        "Licensed under CC BY-NC 4.0.", "mit licenses and the license of mit", "GNU General Public License text " * 2,
        "Permission is hereby granted, free of charge, to everyone who gets a copy of this software",
    ]
    rows = {r.doc_id: r for r in licences.find_licences(_frame(spark, texts)).collect()}
    assert [rows[i].base_labels for i in range(8)] == ["", "", "mit", "apache", "", "", "gpl", ""]
    assert [rows[i].labels for i in range(8)] == ["", "", "mit", "apache", "cc-by-nc", "", "gpl", "mit"]
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word) == (2, 1, 5)
    assert (rows[6].n_base, rows[6].first_word, rows[6].last_word) == (2, 1, 6)
    assert rows[0].first_word is None and rows[0].n_words == 0 and rows[0].score == 0
    assert all(0 <= r.score <= 1 for r in rows.values()) and 0 < rows[7].score < 1


def test_licences_by_name_version_and_tag(spark):
    texts = {
        "Licensed under CC BY 3.0": "CC-BY-3.0", "under CC BY-NC-SA": "CC-BY-NC-SA", "// SPDX-License-Identifier: MIT": "MIT",
        "see http://creativecommons.org/licenses/by-nd/2.5/": "CC-BY-ND-2.5", "Apache-2.0": "Apache-2.0",
        "GNU General Public License, version 3.": "GPL-3.0", "Mozilla Public License, v. 2.0": "MPL-2.0",
        "Lizenz mit Auflagen": "", "the license": "",
    }
    texts |= {t.wording: t.name for t in FULL_TEXTS}
    rows = {r.doc_id: r for r in licences.find_licences(_frame(spark, list(texts))).collect()}
    assert [rows[i].licences for i in range(len(texts))] == list(texts.values())
    assert all(rows[i].score == bool(name) for i, name in enumerate(texts.values()))


def test_phrases_are_found_wherever_they_stand(spark, monkeypatch):
    """Made-up texts of fragments of licences, against a search for every phrase at every word."""
    monkeypatch.setattr(licences, "STRETCH_WORDS", 50)
    draw = random.Random(8)
    key_phrases = {t: [LETTERS.findall(_lower(p)) for p in t.key_phrases] for t in TEMPLATES}
    phrases = [p for own in key_phrases.values() for p in own]
    texts = [None, "", "license " * 500]
    for _ in range(300):
        parts = []
        for _ in range(draw.randrange(12)):
            phrase = draw.choice(phrases)
            parts += draw.choice([phrase, phrase, phrase[:-1], phrase[1:], ["the"], ["été"]])
        texts.append(" ".join(parts))
    rows = {r.doc_id: r for r in licences.find_licences(_frame(spark, texts).repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = LETTERS.findall(text or "")
        longest = {tuple(max((p for p in phrases if words[k:k + len(p)] == p), key=len, default=())) for k in range(len(words))}
        keys = {t: set(map(tuple, own)) for t, own in key_phrases.items() if set(map(tuple, own)) <= longest}
        found = {t for t, own in keys.items() if not any(own < other for other in keys.values())}
        assert rows[i].licences == ",".join(sorted({t.name for t in found}))
        named = [(k, label) for phrase, label in licences.NAMING_PHRASES.items() for k in range(len(words))
                 if words[k:k + len(phrase.split())] == phrase.split()]
        assert rows[i].base_labels == ",".join(sorted({label for _, label in named}))
        assert rows[i].labels == ",".join(sorted({t.label for t in found} | {label for _, label in named}))
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(named))
        places = [k for k, _ in named]
        assert (rows[i].first_word, rows[i].last_word) == (min(places, default=None), max(places, default=None))


def test_licences_of_an_empty_table_and_a_very_long_text(spark):
    assert licences.find_licences(_frame(spark, TEXTS).limit(0)).isEmpty()
    row = licences.find_licences(_frame(spark, ["word " * 400_000 + "MIT License"]).limit(1)).first()
    assert (row.n_words, row.first_word, row.labels) == (400_002, 400_000, "mit")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_the_reference_tokenizer(rank_file):
    with open(rank_file) as lines:
        ranks = bpe.parse_ranks(lines)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec, draw = bpe.Codec(ranks), random.Random(3)
    texts = TEXTS + ["a" * 3000, "ab" * 400 + " " * 700, "don't we'll I'M 's", "x" * 128, "x" * 129, "<|endoftext|>"]
    texts += ["".join(draw.choice("etaoin shré'1") for _ in range(draw.randint(1, 600))) for _ in range(300)]
    ids, counts = codec.encode(texts)
    for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert part.tolist() == expected.encode_ordinary(text or "")
        assert codec.decode(part) == (text or "").encode()


def test_tokenizer_columns_round_trip(spark, rank_file):
    tokenizer = bpe.Tokenizer(spark, rank_file)
    encoded = bpe.encode_documents(_frame(spark, TEXTS), tokenizer, ids_column="n")
    for row in encoded.withColumn("back", tokenizer.decode(encoded["n"])).collect():
        assert bytes(row.back).decode() == (TEXTS[row.doc_id] or "")


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    for _ in range(50):
        symbols = np.append(draw.integers(0, 4, draw.integers(1, 200)), 0)
        phrases = draw.integers(1, 5, (12, int(draw.integers(1, 5))))
        found = sorted(zip(*(x.tolist() for x in FMIndex(symbols).find(phrases))))
        size = phrases.shape[1]
        assert found == sorted(
            (i, at) for i, p in enumerate(phrases) for at in range(len(symbols) - size + 1)
            if np.array_equal(symbols[at:at + size], p)
        )


def test_benchmark_passages_match_plain_python(spark, monkeypatch):
    draw = random.Random(5)
    items = [(i, " ".join(draw.choice("abcdefg") for _ in range(draw.randint(0, 14)))) for i in range(12)]
    items += [(3, "b a d g e s"), (None, "x y z"), (99, None)]
    texts = TEXTS + [" ".join(draw.choice("abcdefgh") for _ in range(60)) for _ in range(20)]
    texts += ["Before. " + items[k][1].upper() + "! After" for k in range(12)]
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 5)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = _frame(spark, texts)
    found = decontamination.find_benchmark_passages(docs, benchmark, phrase_words=4)
    phrases = collections.defaultdict(set)
    for item, text in items:
        words = LETTERS.findall(_lower(text))
        size = min(4, len(words))
        for i in range(len(words) - size + 1) if size and item is not None else ():
            phrases[tuple(words[i:i + size])].add(item)
    for row in found.withColumn("hit", decontamination.n_hit_words()).collect():
        words, hit, ids = LETTERS.findall(_lower(texts[row.doc_id])), set(), set()
        for phrase, of in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    ids |= of
        assert (row.found.n_words, row.hit, set(row.found["items"])) == (len(words), len(hit), ids)


def test_benchmark_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = _frame(spark, [None, "clean text", f"Keep this, {passage.title()}. And this é.", passage])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.remove_benchmark_passages(docs, benchmark).collect()}
    assert [rows[i].text for i in range(4)] == [None, "clean text", "Keep this, . And this é.", ""]
    assert rows[2].n_words == "clash"


def test_pseudonyms_keep_the_format(spark):
    # Made-up personal data; the second card number fails its check.
    text = (
        "card 4539 1488 0343 6467 or 4539 1488 0343 6468, ip 10.20.30.40, born 1990-02-28, +1 (632) 555-4827, "
        "ana.b7@mail.example.com, version 1.2.3.4.5, 2023-02-31, password=ab12cd34ef"
    )
    docs = _frame(spark, [None, "", "nothing here", text, text + " ip 10.20.30.40", "y" * 50_000 + "@"])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key", count_column="n").collect()}
    assert [rows[i].text for i in (0, 1, 2)] == [None, "", "nothing here"] and rows[5].text == "y" * 50_000 + "@"
    assert [rows[i].n for i in range(6)] == [0, 0, 0, 6, 7, 0]
    out = rows[3].text
    shape = (
        r"card (\d{4} \d{4} \d{4} \d{4}) or 4539 1488 0343 6468, ip (\d+\.\d+\.\d+\.\d+), born (\d{4}-\d\d-\d\d), "
        r"(\+1 \(\d{3}\) \d{3}-\d{4}), ([a-z]+\.[a-z]\d@[a-z]+\.[a-z]+\.com), version 1\.2\.3\.4\.5, 2023-02-31, "
        r"password=([a-z0-9]{10})"
    )
    found = re.fullmatch(shape, out)
    assert found, out
    digits = [int(d) for d in found[1].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(value not in text for value in found.groups())
    assert rows[4].text == f"{out} ip {found[2]}"


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up card numbers with a right check digit.
    cards = ["4111 1111 1111 1111", "4539-1488-0343-6467", "3782 822463 10005", "4111111111111111", "4539 14880343 6467"]
    around = ["{}", "{} 12/27", "{} 123", "{} 1234", "12/27 {}", "123 {}", "1234 {}", "7 {} 12 2027", "{}-123", "{}, 3rd"]
    texts = [a.format(card) for card in cards[:4] for a in around] + [cards[4], f"{cards[0]} {cards[1]} 1990-02-28"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(_frame(spark, texts), "key", count_column="n").collect()}
    new = {card: rows[i * len(around)].text for i, card in enumerate(cards[:4])}
    assert all(a != b for a, b in new.items()) and rows[40].text != cards[4]
    for i, text in enumerate(texts[:40]):
        card = cards[i // len(around)]
        assert (rows[i].text, rows[i].n) == (text.replace(card, new[card]), 1), text
    assert rows[41].n == 3 and rows[41].text.startswith(f"{new[cards[0]]} {new[cards[1]]} ")


def test_spellings_of_personal_data(spark):
    # Made-up personal data and secrets; only the part between « and » may change.
    marked = [
        "API_KEY=«ab12cd34ef»", "Password: «Ab12cd34ef»", '{"password": "«ab12cd34ef»"}', "secret_key=«ab12cd34ef»",
        r'{\"accessToken\":\"«ab12cd34ef»\"}', "AWS_SECRET_ACCESS_KEY = '«ab12cd34ef»'", "api-key => «ab12cd34ef»",
        "call («555) 123-4567».", "call «555-123-4567», now", "call 1-«800-555-0199»", "tel. «020 7946 0958»",
        "tel. «06 12 34 56 78»", "tel. («11) 91234-5678»", "born «1980-04-12»T00:00:00", "born «1980-04-12».",
    ]
    same = ["Nature (2005) 123-145", "tokens and passwords", "from 01-02-03 to 1980-04-12x", "1 234 567 890"]
    texts = [re.sub("[«»]", "", m) for m in marked] + same
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(_frame(spark, texts), "key", count_column="n").collect()}
    for i, text in enumerate(marked):
        head, tail = text[:text.index("«")], text[text.index("»") + 1:]
        assert rows[i].n == 1 and rows[i].text != texts[i], text
        assert rows[i].text.startswith(head) and rows[i].text.endswith(tail) and len(rows[i].text) == len(texts[i]), text
    assert [rows[len(marked) + i].text for i in range(len(same))] == same


def test_digit_strings_are_permuted(spark):
    from pyspark.sql import functions as F

    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    permuted = [r[0] for r in numbers.select(pseudonyms.permuted_digits(F.col("d"), "key")).collect()]
    assert len(set(permuted)) == 1000 and all(len(p) == 3 for p in permuted)


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(2)
    features = draw.random((6000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(features[:4000], labels[:4000])
    assert ((model.score(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.95
    assert AdditiveModel(np.zeros((0, 3)), np.zeros(0)).score(features[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark, data_root):
    from pyspark.sql import functions as F

    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 4 != 2"))
    held_out = docs.join(labels.where("doc_id % 4 = 2"), "doc_id")
    score = quality.quality_score(F.col("text"), model)
    rows = held_out.select("quality", score.alias("score")).collect()
    assert sum((r.score >= quality.GOOD_SCORE) == bool(r.quality) for r in rows) / len(rows) > 0.95
    odd = _frame(spark, TEXTS).select(score.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels(spark):
    model = quality.train(_frame(spark, TEXTS), spark.createDataFrame([], "doc_id long, quality int"))
    assert model.score(quality.text_features(pa.array(["a b"]))).tolist() == [0.5]


def test_phone_numbers_of_any_length_and_spelling(spark):
    # Made-up numbers.
    long_ones = ["+123 (4567) 8901 2345 6789 0123", "+1234 5678 9012 3456", "+" + "1" * 30]
    alike = ["+16325554827", "+1 632 555 4827", "+1 (632) 555-4827"]
    texts = [*long_ones, *alike, "+551198765432", "+55 11 9876 5432"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(_frame(spark, texts), "key", count_column="n").collect()}
    assert [rows[i].text for i in range(3)] == long_ones
    new = [re.sub("[^0-9]", "", rows[i].text) for i in range(3, 8)]
    assert new[0] == new[1] == new[2] != "16325554827" and new[0][0] == "1" and new[3] == new[4] and new[3][:2] == "55"
    for size in range(8, 31):
        number = "+" + "123456789" * 4
        text = _frame(spark, [number[:size + 1]])
        assert len(pseudonyms.pseudonymize(text, "key").first().text) == size + 1


def test_many_passes_over_a_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 1)
    items = spark.createDataFrame([(i, f"item number w{i}") for i in range(30)], "item_id long, text string")
    docs = _frame(spark, ["an item number w7, then item number w29", "item number", None])
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert [sorted(rows[i].found["items"]) for i in range(3)] == [[7, 29], [], []]
    assert "_pass_0" not in decontamination.find_benchmark_passages(docs, items).columns
