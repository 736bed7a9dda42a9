"""Recovery of quarantined records, against plain Python over the whole topic and on made-up messages."""

import json
import os
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.plans import recovery
from campus_analytics.schemas import KINDS
from campus_analytics.streaming.ingest import read_landed, read_quarantine


def _plain(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).strip().lower()


def _recovered(value):
    """(kind, wire name, text) of what a message holds but for its spelling."""
    try:
        parsed = json.loads(value.decode())
    except ValueError:
        return []
    if not isinstance(parsed, dict) or any(all(f.wire in parsed for f in spec) for spec in KINDS.values()):
        return []
    out = []
    for kind, spec in KINDS.items():
        found = [[v for k, v in parsed.items() if _plain(k) == _plain(f.wire)] for f in spec]
        if all(len(values) == 1 for values in found):
            texts = [v[0] if v[0] is None or isinstance(v[0], str) else json.dumps(v[0], separators=(",", ":")) for v in found]
            out += [(kind, f.wire, text) for f, text in zip(spec, texts)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_fields_match_plain_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables, "topic_log.parquet")).to_pylist()
    expected = {(r["partition"], r["offset"], *field) for r in rows for field in _recovered(r["value"])}
    assert expected and set(map(tuple, jobs.recover_misspelt_messages(spark, tables).collect())) == expected


def test_recovery_lands_once_and_empties_the_quarantine(spark, tmp_path, monkeypatch):
    # Made-up enrolments with misspelt keys.
    names = [f.wire for f in KINDS["enrolment"]]
    good = {name.upper() + " ": i for i, name in enumerate(names)}
    messages = [good, {**good, "curso": 1}, {k: v for k, v in good.items() if k != "CURSO "}, {**good, "Extra": 2.50}]
    rejected = [(0, i, json.dumps(m, ensure_ascii=i % 2 == 0).encode(), "unrouted") for i, m in enumerate(messages)]
    table = spark.createDataFrame(rejected, "partition int, offset long, value binary, reason string")
    raw, quarantine = f"{tmp_path}/raw", f"{tmp_path}/quarantine"
    table.withColumn("timestamp", F.current_timestamp()).write.parquet(f"{quarantine}/batch=a")

    def landed():
        return sorted((r.kind, r.offset) for r in read_landed(spark, raw).collect())

    with monkeypatch.context() as stopped:
        stopped.setattr(recovery, "take_out_of_quarantine", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.recover_misspelt_messages(spark, raw, quarantine)
    assert landed() == [("enrolment", 0), ("enrolment", 3)]
    # More of the kind arrives before the recovery is run again.
    more = spark.createDataFrame([(1, 9, *rejected[0][2:])], table.schema).withColumn("timestamp", F.current_timestamp())
    more.write.parquet(f"{quarantine}/batch=b")
    assert recovery.recover_misspelt_messages(spark, raw, quarantine).select("offset").distinct().count() == 3
    assert landed() == [("enrolment", 0), ("enrolment", 3), ("enrolment", 9)]
    assert sorted(r.offset for r in read_quarantine(spark, quarantine).collect()) == [1, 2]
    assert recovery.recover_misspelt_messages(spark, raw, quarantine).isEmpty() and len(landed()) == 3
