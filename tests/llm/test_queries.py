"""The queries over whole tables: digests, orders and the rule for held-out labels, against plain Python."""

import base64
import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from campus_analytics.llm import queries
from campus_analytics.llm.bpe import SPLIT_PATTERN

SPACED = re.compile("[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _sha(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_root):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet")).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_digests(spark, small_tables, texts, bpe):
    rows = queries.tokenize_documents(spark, small_tables).collect()
    expected = set()
    for doc_id, text in texts.items():
        ids = bpe.encode_ordinary(text)
        expected.add((doc_id, len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(text)))
    assert set(map(tuple, rows)) == expected


def test_exact_copy_digests(spark, small_tables, texts):
    first, size = {}, {}
    normal = {doc_id: re.sub("[\x20\x09-\x0D]+", " ", text) for doc_id, text in texts.items()}
    for doc_id in sorted(texts):
        first.setdefault(normal[doc_id], doc_id)
        size[normal[doc_id]] = size.get(normal[doc_id], 0) + 1
    expected = {(i, first[t], size[t], first[t] == i, _sha(t)) for i, t in normal.items()}
    assert set(map(tuple, queries.find_exact_copies(spark, small_tables).collect())) == expected


def test_benchmark_item_digests(spark, small_tables, texts):
    phrases = {}
    for item in pq.read_table(os.path.join(small_tables, "benchmark.parquet")).to_pylist():
        words = LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item["text"] or ""))
        for k in range(max(len(words) - 9, 1) if words else 0):
            phrases.setdefault(tuple(words[k:k + 10]), set()).add(item["item_id"])
    sizes = sorted({len(p) for p in phrases})
    rows = {r.doc_id: r for r in queries.find_benchmark_passages(spark, small_tables).collect()}
    for doc_id, text in texts.items():
        words, hit, items = LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := phrases.get(tuple(words[k:k + size])):
                    items |= found
                    hit.update(range(k, k + size))
        digest = _sha(",".join(sorted(map(str, items))))
        assert tuple(rows[doc_id]) == (doc_id, len(words), len(hit), len(items), digest, bool(hit))


def test_crawl_rules(spark, tmp_path):
    cases = {
        "https://example.org/en/1": ("example.org/en/1", "block"), "https://www.example.org/en/17?q": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"), "https://example.org/es/1": ("example.org/es/", "block"),
        "https://example.com/fr/1": ("com/fr/", "allow"), "https://example.com/de/1": ("com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in queries.judge_urls(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(cases.values()))


def test_labels_are_held_out_by_id(spark, small_tables, texts):
    rows = queries.score_quality(spark, small_tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_documents_become_tokens(spark, small_tables, texts, bpe):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert 0 < len(rows) < len(texts) and len({r.doc_id for r in rows}) == len(rows)
    for row in rows:
        assert row.decodes_exactly and np.frombuffer(row.token_ids, "<u4").tolist() == bpe.encode_ordinary(row.text or "")


def test_stages_keep_documents_without_tables(spark, small_tables, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
