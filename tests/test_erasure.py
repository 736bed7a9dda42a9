"""Erasing students from every zone of a lake, and what later cycles bring."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.operators.joins import broadcast_if_small
from campus_analytics.plans import erasure, lake
from campus_analytics.plans.erasure import erase_students
from campus_analytics.schemas import KINDS
from campus_analytics.sources.curated_zone import read_curated
from campus_analytics.sources.raw_zone import land_raw_csv, read_raw_csv
from campus_analytics.sources.topic import either_file_or_folder
from campus_analytics.streaming.erased import STUDENT_ID
from campus_analytics.streaming.ingest import BatchLander, ingest_available, read_quarantine

AS_OF = dt.date(2026, 6, 30)


def _state(spark, root):
    """All rows of the lake by zone and kind, each after the student's id or, in quarantine, all its numbers."""
    rows = {}
    for kind, column in STUDENT_ID.items():
        table = lake.TABLE_OF_KIND[kind]
        wire = next(f.wire for f in KINDS[kind] if f.name == column)
        raw, curated = read_raw_csv(spark, f"{root}/raw", kind, KINDS[kind]), read_curated(spark, f"{root}/curated", table)
        for zone, name, frame in (("raw", wire, raw), ("curated", column, curated)):
            rows[zone, kind] = sorted((re.sub(r"\..*", "", str(r[name])).strip(), str(r)) for r in frame.collect())
    numbers = [(" ".join(sorted(n.decode() for n in set(re.findall(rb"\d+", r.value)))), str(r))
               for r in read_quarantine(spark, f"{root}/quarantine").collect()]
    rows["quarantine", "message"] = sorted(numbers)
    return rows


def test_erased_students_are_gone_for_good_and_others_unchanged(spark, small_tables, tmp_path):
    source, root = f"{small_tables}/topic_log.parquet", f"{tmp_path}/lake"
    lake.run_cycle(spark, either_file_or_folder(source), root, AS_OF)
    before = _state(spark, root)
    ids = sorted({i for i, _ in before["raw", "enrolment"] if i.isdigit()})[::3]
    in_quarantine = {n for text, _ in before["quarantine", "message"] for n in text.split() if len(n) == 12}
    ids = sorted({*ids, *sorted(in_quarantine)[::2]})
    requests = spark.createDataFrame([(int(i),) for i in ids], "Matricula long")

    def erase():
        zones = [f"{root}/{zone}" for zone in ("raw", "quarantine", "curated", "erased")]
        return {(r.zone, r.kind): (r.removed, r.kept) for r in erase_students(spark, requests, *zones).collect()}

    counts, after = erase(), _state(spark, root)
    for key, rows in before.items():
        left = [r for r in rows if not set(r[0].split()) & set(ids)]
        assert after[key] == left and counts[key] == (len(rows) - len(left), len(left))
    assert all(counts[key][0] for key in before)
    assert all(removed == 0 for removed, _ in erase().values())

    # The whole topic once more, as a new delivery under other offsets.
    again = f"{tmp_path}/again"
    spark.read.parquet(source).withColumn("offset", F.col("offset") + 10**9).write.parquet(again)
    lander = BatchLander(f"{root}/raw", f"{root}/quarantine", f"{tmp_path}/checkpoint", erased_root=f"{root}/erased")
    ingest_available(spark, again, lander.raw_root, lander.quarantine_root, lander.checkpoint, lander=lander)
    lake.refresh_curated(spark, f"{root}/raw", f"{root}/curated")
    later = _state(spark, root)
    assert all(not set(i.split()) & set(ids) for rows in later.values() for i, _ in rows)
    assert all(later["curated", kind] == after["curated", kind] for kind in STUDENT_ID)
    assert lander.landed["enrolment"] == len(after["raw", "enrolment"])


@pytest.mark.parametrize("most", [0, 100])
def test_only_files_that_hold_requested_students_are_read_again(spark, tmp_path, monkeypatch, most):
    """With more requests than may be broadcast, and with few."""
    monkeypatch.setattr(erasure, "broadcast_if_small", lambda df: broadcast_if_small(df, most))
    # Made-up ids per batch: repeated, spelt in two ways, missing, not a number.
    batches = {"some": ["1", "1", "1.0", "2", "2", None, "x"], "nobody": ["3", "3", None], "all": ["1", "1"]}
    root, names = str(tmp_path), [f.wire for f in KINDS["enrolment"]] + ["partition", "offset"]
    for batch, ids in batches.items():
        rows = [{"Matrícula do aluno": i, "Status": "Passou", "partition": "0", "offset": "7"} for i in ids]
        texts = [tuple(row.get(n) for n in names) for row in rows]
        land_raw_csv(spark.createDataFrame(texts, ", ".join(f"`{n}` string" for n in names)).coalesce(1), f"{root}/raw", "enrolment", batch)
    lake.refresh_curated(spark, f"{root}/raw", f"{root}/curated")

    read, plans = [], []
    replace = erasure.replace_files

    def replace_and_note(files, rows, *args, **options):
        read.extend(sorted(re.search("batch=([a-z]+)", f).group(1) for f in rows.inputFiles()))
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(files, rows, *args, **options)

    monkeypatch.setattr(erasure, "replace_files", replace_and_note)
    requests = spark.createDataFrame([(1,), (1,), (None,), (9,)], "Matricula long")
    zones = [f"{root}/{zone}" for zone in ("raw", "quarantine", "curated", "erased")]
    counts = {(r.zone, r.kind): (r.removed, r.kept) for r in erase_students(spark, requests, *zones).collect()}
    assert read == ["all", "some"] and ("strategy=broadcast" in plans[0]) == (most > 0)
    assert counts["raw", "enrolment"] == (5, 7) and counts["raw", "student"] == (0, 0)
    # Typed, the ids are 1, 2, 3 and missing, each with one distinct record.
    assert counts["curated", "enrolment"] == (1, 3) and counts["curated", "activity"] == (0, 0)
    left = [r["Matrícula do aluno"] for r in read_raw_csv(spark, f"{root}/raw", "enrolment", KINDS["enrolment"]).collect()]
    assert sorted(left, key=str) == ["2", "2", "3", "3", None, None, "x"]


def test_job_counts_every_zone(spark, small_tables):
    rows = {(r.zone, r.kind): (r.removed, r.kept) for r in jobs.erase_students(spark, small_tables).collect()}
    assert len(rows) == 7 and all(rows["curated", kind][0] for kind in STUDENT_ID)
    landed = jobs.ingest_topic_backlog(spark, small_tables).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in landed if r.kind in STUDENT_ID} == {k: sum(rows["raw", k]) for k in STUDENT_ID}
