"""Operators that compare documents or write files, against plain Python versions of their definitions."""

import gzip
import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from campus_analytics.llm import near_duplicates, substrings, url_filter, warc
from campus_analytics.llm.components import connected_components

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _made_up_texts(seed):
    """Texts with exact copies, near copies and shared passages."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 12, 13, 14, 60, 200]))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{draw.choice(words)} {passage} {draw.choice(words)}" for _ in range(10)] + texts[:8]
    for text in texts[:20]:
        changed = text.split()
        changed[draw.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    return texts + ["", None, " \n", "a " * 40, "a " * 40]


def test_repeated_passages_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 3000)  # several blocks
    texts = _made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    first = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        removed = {j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(k, k + 13)}
        for run in runs:
            first.setdefault(run, i)
        kept = " ".join(w for j, w in enumerate(words) if j not in removed)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(words), len(removed), kept)


def test_repeated_passages_after_a_text_without_words(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(0, None), (1, passage), (2, f"{passage} end")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_removed, r.text) for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == {0: (0, ""), 1: (0, passage), 2: (13, "end")}


def test_repeated_passages_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert substrings.remove_repeated_passages(docs).count() == 3
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0


def test_components(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for edge in edges for n in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(n, r) for n, r in root.items() if n != r}


def _expected_classes(texts):
    sets = []
    for text in texts:
        words = LETTERS.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and common >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return list(zip(root, links))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_NODES", 3)  # families over several chunks
    texts = _made_up_texts(4)
    base = texts[6] if len(texts[6]) > 300 else " ".join(f"v{i}" for i in range(200))
    words = base.split()
    texts += [" ".join([*words[:k * 9], "new", *words[k * 9 + 1:]]) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _expected_classes(texts)
    kept = near_duplicates.keep_one_per_class(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for root, _ in _expected_classes(texts)})


def test_rows_are_filtered_by_their_node(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("node"), F.col("id").alias("part"))
    wanted = rows.where("part % 50 = 0")
    found = near_duplicates._likely_among(rows, wanted.select("node"))
    assert found.columns == rows.columns and wanted.exceptAll(found).isEmpty() and found.count() < 500
    assert near_duplicates._likely_among(rows, wanted.limit(0)).isEmpty()


def test_near_duplicates_after_a_text_without_words(spark):
    texts = [None, "a b c d e", "A b c d e!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {0: (0, 0), 1: (1, 1), 2: (1, 1)}


def test_near_duplicates_with_one_frequent_text(spark):
    """Most documents are copies of one text or have none, so both are dealt out over several tasks."""
    common = " ".join(f"w{i}" for i in range(50))
    texts = [common] * 300 + [None] * 300 + [f"{common} tail", "something else altogether"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: (0, 300) if t and t.startswith(common) else (i, 0) for i, t in enumerate(texts)}


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0


def test_bands_reach_the_recall():
    bands = near_duplicates.bands_for(0.8, 0.999, 6)
    assert 1 - (1 - 0.8**6) ** bands >= 0.999 > 1 - (1 - 0.8**6) ** (bands - 1)


RULES = [url_filter.Rule(*r) for r in (("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/es/ok"))]


def test_url_rules(spark):
    cases = {
        "http://Example.ORG/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://www.example.org/es/okay#f": ("www.example.org", "/es/okay", "example.org/es/ok", "allow"),
        "https://example.org": ("example.org", "", None, "review"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "example.org/es/": ("", "", None, "review"), None: ("", "", None, "review"), "": ("", "", None, "review"),
        "http://a.net/://org/": ("a.net", "/://org/", None, "review"),
        "x\n://org?/": ("org", "", None, "review"),
    }
    rows = [(i, url, "clash") for i, url in enumerate(cases)]
    pages = spark.createDataFrame(rows + rows, "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, RULES, default="review").collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == list(cases.values())[row.page_id]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) key")
    cascade = url_filter.build_cascade(universe.where("key % 97 = 0"), universe)
    wrong = universe.where(url_filter.is_listed(universe["key"], cascade) != (universe["key"] % 97 == 0))
    assert len(cascade) > 1 and wrong.count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [
        (5, "http://b.org/x", long), (2, "http://a.org/x", long), (9, "http://a.org/x", long), (3, None, "short"),
        (4, "http://c.org/\nWARC-Type: x", "short"), (7, "http://a.org/", None), (8, "", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    captures = warc.capture_histories(warc.read_captures(spark, str(tmp_path / "warc"))).orderBy("range", "place").collect()
    found = {r.page_id: r for r in captures}
    assert len(captures) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page != 2
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 2) if revisit else ("response", None))
    assert [r.page_id for r in captures if r.url.startswith("http://")] == [7, 2, 9, 5, 4]


def test_records_are_read_by_their_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)  # several archives
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 20)
    draw = random.Random(9)
    rows = [(i, f"http://a.org/{i % 7}", draw.randbytes(draw.randrange(400)).hex(), "clash") for i in range(100)]
    rows += [(i, "http://a.org/", rows[99][2] + "x" * 200, "clash") for i in range(100, 140)] + rows[:5]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string").repartition(3)
    folder = str(tmp_path / "warc")
    warc.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    captures = warc.capture_histories(warc.read_captures(spark, folder))
    histories = captures.orderBy("range", "place").collect()
    assert sorted(r.page_id for r in histories) == sorted(r[0] for r in rows)
    assert len({r.range for r in histories}) > 3 and len({r.archive for r in histories}) > 3
    urls = [(r.url, r.page_id) for r in histories]
    assert urls == sorted(urls)
    for row in histories:
        with open(row.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(row.offset)
            record = gzip.decompress(archive.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and b"\r\n\r\nHTTP/1.1 200 OK\r\n" in record
    stored = warc.read_payloads(spark, folder, captures.where("record_type = 'response'")).collect()
    payloads = {(r.page_id, bytes(r.payload).decode()) for r in stored}
    assert payloads == {r[:3:2] for r in rows if r[0] <= 100}


def test_archives_of_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    assert warc.capture_histories(warc.read_captures(spark, str(tmp_path / "warc"))).isEmpty()


def test_merging_runs():
    draw = random.Random(6)
    for n in range(8):
        runs = [sorted(({"order": str(draw.random())} for _ in range(draw.randrange(6))), key=lambda c: c["order"]) for _ in range(n)]
        expected = sorted((c["order"] for run in runs for c in run))
        assert [c["order"] for c in warc.merge_runs(runs)] == expected


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    draw = random.Random(6)
    text, other, third = (" ".join(f"w{draw.randrange(9999)}" for _ in range(80)) for _ in range(3))
    near = f"{text} end"
    rows = [(0, text), (1, near), (1, other), (1, other), (None, near), (None, third), (None, third), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(
        map(str, [(0, text), (1, other), (None, third), (2, None), (3, "")])
    )
    assert near_duplicates.keep_one_per_class(docs.limit(0)).isEmpty()
