import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from campus_analytics.llm import exact_duplicates, periodic_runs, prefix_trie

DOCS = "doc_id long, text string, digest string"


def _normal(text):
    return re.sub("[\x20\x09-\x0D]+", " ", text or "")


def _expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[_normal(text)].append(doc_id)
    return {
        (doc_id, min(groups[_normal(text)]), len(groups[_normal(text)]), sha256(_normal(text).encode()).digest())
        for doc_id, text in rows
    }


@pytest.mark.parametrize("n_held", [0, 60, 120])
def test_copies_are_found_whatever_the_index_holds(spark, monkeypatch, n_held):
    monkeypatch.setattr(exact_duplicates, "SHARD_DIGESTS", 8)
    rng = random.Random(n_held)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\xa0b", " a b", "ä\x0bb", "long " * 30_000]
    rows = [(i, rng.choice([*texts, f"text {rng.randrange(40)}"])) for i in range(120)]
    # A clashing column name must not matter.
    signed = exact_duplicates.sign(spark.createDataFrame([(*r, "x") for r in rows], DOCS))
    index = exact_duplicates.index_of(signed.where(F.col("doc_id") < n_held))
    judged = exact_duplicates.judge_copies(signed, index).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in judged} == _expected_copies(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in judged) and len(judged) == len(rows)


def test_copies_among_reused_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    signed = exact_duplicates.sign(spark.createDataFrame(rows, "doc_id long, text string"))
    judged = exact_duplicates.judge_copies(signed, exact_duplicates.index_of(signed)).collect()
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in judged if r.kept]
    assert sorted(kept, key=str) == [(1, 1, 2), (1, 1, 2), (None, None, 2)]


def test_later_deliveries_lose_what_the_index_holds(spark, tmp_path):
    earlier = exact_duplicates.sign(spark.createDataFrame([(7, "a"), (8, "b")], "doc_id long, text string"))
    exact_duplicates.index_of(earlier).write.parquet(f"{tmp_path}/index")
    later = exact_duplicates.sign(spark.createDataFrame([(1, "a"), (2, "c"), (3, "c")], "doc_id long, text string"))
    judged = exact_duplicates.judge_copies(later, spark.read.parquet(f"{tmp_path}/index"))
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in judged.collect()) == [(1, 7, False), (2, 2, True), (3, 2, False)]


def test_nothing_comes_of_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    signed = exact_duplicates.sign(docs)
    assert exact_duplicates.judge_copies(signed, exact_duplicates.index_of(signed)).isEmpty()
    assert periodic_runs.collapse_runs(docs).isEmpty()
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.turn_paths(turns)).isEmpty()


def _runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "a b c d e f g h i " * 2 + "a b c d e f g h"]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([30, 200, 1500]):
            block = [rng.choice("abcxyz") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 40, 150]))]
            words += (block * 12)[:rng.randrange(len(block), 12 * len(block))]
        texts.append(" ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()}
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = _runs(words)
        dropped = {i for s, q, length in runs for i in range(s + q, s + length)}
        row = got[doc_id]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_longer_than_a_tile_are_whole(spark):
    text = "start " + "same " * 300_000 + "end " + " ".join(f"w{i % 5000}" for i in range(20_000))
    row = periodic_runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 1, 300_000), (300_002, 5000, 20_000)]
    assert len(row.text.split()) == 3 + 5000


def _nodes(paths):
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    return members


@pytest.mark.parametrize("most_edges", [3, 1000])
def test_trie_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, most_edges):
    rng = random.Random(5)
    paths = {i: tuple(rng.choice("ab") for _ in range(rng.choice([0, 1, 2, 3, 9, 40]))) for i in range(80)}
    paths |= {100 + i: tuple("a" * i) for i in range(40)}
    monkeypatch.setattr(prefix_trie, "TRIE_NODES", most_edges)
    members, found = _nodes(paths), defaultdict(lambda: [0, None])
    trie = prefix_trie.ZFastTrie()
    for conv_id, path in rng.sample(sorted(paths.items()), len(paths)):
        prefixes = ["".join(path[:d]).encode() for d in range(len(path) + 1)]
        trie.insert(prefixes, [0] * len(prefixes), conv_id)
        if len(trie) >= most_edges or len(paths) == conv_id:
            _merge(found, trie)
            trie = prefix_trie.ZFastTrie()
    _merge(found, trie)
    assert {tuple(p.decode()): (n, c) for p, (n, c) in found.items()} == {p: (len(m), m[0]) for p, m in members.items()}


def _merge(found, trie):
    for row in trie.expand().to_pylist():
        assert row["depth"] == len(row["prefix"]) and row["parent"] == (row["prefix"][:-1] if row["depth"] else None)
        n, conv_id = found[row["prefix"]]
        found[row["prefix"]] = [n + row["n_convs"], row["conv_id"] if conv_id is None else min(conv_id, row["conv_id"])]


def test_trie_of_conversations_with_odd_rows(spark):
    # Made-up turns: a missing number, role or text, a repeated row, a column of another use.
    turns = [(1, None, None, "hi", 0), (1, 2, "user", None, 0), (2, 1, "", "hi", 0), (2, 1, "", "hi", 0), (None, 1, "user", "x", 0)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth long")
    rows = prefix_trie.prefix_nodes(prefix_trie.turn_paths(table)).orderBy("depth", "conv_id").collect()
    digest = {ids: sha256(ids.encode()).hexdigest() for ids in ("", "1", "2")}
    assert [tuple(r) for r in rows] == [
        (1, 0, None, 2, 1, 2, 2, digest[""]), (1, 1, 1, 2, 2, 2, 2, digest[""]),
        (1, 2, 1, 1, 0, 1, 0, digest["1"]), (2, 2, 1, 1, 0, 1, 0, digest["2"]),
    ]
