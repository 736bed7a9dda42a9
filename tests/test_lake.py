import datetime as dt

import pytest
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.plans import curate, lake, publish
from campus_analytics.schemas import COURSE_LIST_HEADERS, COURSE_SHEET, KINDS
from campus_analytics.sources import raw_zone
from campus_analytics.sources.curated_zone import current_folders, read_curated, write_curated
from campus_analytics.sources.raw_zone import land_raw_csv
from campus_analytics.sources.tables import read_table
from campus_analytics.sources.topic import read_topic

AS_OF = dt.date(2026, 6, 30)


def test_cycles_land_new_messages_only_and_end_like_one_run(spark, small_tables, tmp_path):
    topic = read_topic(spark, f"{small_tables}/topic_log.parquet")
    early = F.col("offset") % 2 == 0
    source, root = f"{tmp_path}/topic", f"{tmp_path}/lake"
    topic.where(early).write.parquet(source)
    first = lake.run_cycle(spark, source, root, AS_OF, read_table(spark, small_tables, "course_sheet")).collect()
    topic.where(~early).write.mode("append").parquet(source)
    second = {r.table: r for r in lake.run_cycle(spark, source, root, AS_OF).collect()}
    idle = {r.table: r for r in lake.run_cycle(spark, source, root, AS_OF).collect()}

    backlog = jobs.ingest_topic_backlog(spark, small_tables).count()
    assert sum(r.landed for r in [*first, *second.values()] if r.table != "courses") == backlog
    assert all(r.landed == 0 and r.rows == second[t].rows for t, r in idle.items())
    for table in ("courses", "students", "subjects", "enrolments", "activities"):
        name = "normalize_course_sheet" if table == "courses" else f"normalize_{table}"
        whole, kept = getattr(jobs, name)(spark, small_tables), read_curated(spark, f"{root}/curated", table)
        assert whole.exceptAll(kept).isEmpty() and kept.exceptAll(whole).isEmpty()
    cycles = list((tmp_path / "lake" / "reports").iterdir())
    assert len(cycles) == 3 and all(len(list(c.iterdir())) == len(curate.REPORTS) for c in cycles)


def test_course_lists_read_alike_under_both_sets_of_headers(spark, tmp_path):
    names = [f.wire for f in COURSE_SHEET]
    rows = spark.createDataFrame([("1", "Letras, manhã", "8", "60", "6", "30.5")], names)
    lake.land_course_list(rows, f"{tmp_path}/spaced")
    land_raw_csv(rows, f"{tmp_path}/plain", lake.COURSE_LISTS, "a")
    both = [lake.landed_records(spark, f"{tmp_path}/{zone}", lake.COURSE_LISTS).collect() for zone in ("spaced", "plain")]
    assert both[0] == both[1] and tuple(both[0][0]) == (1, "Letras, manhã", 8, 60, 6, 30)
    header = next((tmp_path / "spaced").rglob("part-*.csv")).read_text().splitlines()[0]
    assert set(COURSE_LIST_HEADERS) <= set(header.split(","))


def test_readers_keep_their_snapshot_and_failed_refreshes_change_nothing(spark, tmp_path):
    root = str(tmp_path / "curated")
    write_curated({"a": spark.range(3), "b": spark.range(1)}, root)
    before = read_curated(spark, root, "a")
    write_curated({"a": before.where("id > 0")}, root)
    assert (before.count(), read_curated(spark, root, "a").count(), read_curated(spark, root, "b").count()) == (3, 2, 1)
    with pytest.raises(Exception):
        write_curated({"a": spark.range(9), "b": spark.range(1).select(F.raise_error(F.lit("stop")))}, root)
    assert read_curated(spark, root, "a").count() == 2
    with pytest.raises(LookupError):
        read_curated(spark, root, "c")


def test_publishing_twice_gives_every_message_its_own_position(spark, small_tables, tmp_path):
    rows, log = read_table(spark, small_tables, "enrolments"), f"{tmp_path}/log"
    for _ in range(2):
        publish.publish_records(rows, "enrolment", topic="registros", file_log=log)
    sent = spark.read.parquet(log)
    assert sent.select("partition", "offset").distinct().count() == sent.count() == 2 * rows.count()


def _land_enrolments(spark, raw, batch, rows):
    names = [*(f.wire for f in KINDS["enrolment"]), "partition", "offset"]
    texts = [(*(None if v is None else str(v) for v in row), "0", str(i)) for i, row in enumerate(rows)]
    land_raw_csv(spark.createDataFrame(texts, ", ".join(f"`{n}` string" for n in names)), raw, "enrolment", batch)


def _record(student, grade=70, reason=None):
    return (1, 10, "01/02/2024", student, grade, 80, "Aprovado", reason)


def test_refreshes_parse_new_batches_only_and_equal_a_rebuild(spark, tmp_path, monkeypatch):
    raw, curated_root, kinds = f"{tmp_path}/raw", f"{tmp_path}/curated", {"enrolments": "enrolment"}
    parsed = []
    whole = lake.landed_records

    def watched(spark, raw_root, kind, files=None):
        parsed.append("all" if files.count() == raw_zone.raw_files(spark, raw_root, kind).count() else "new")
        return whole(spark, raw_root, kind, files)

    monkeypatch.setattr(lake, "landed_records", watched)
    monkeypatch.setattr(lake, "MOST_FOLDERS", 2)

    def refresh():
        parsed.clear()
        lake.refresh_curated(spark, raw, curated_root, kinds)
        now, rebuilt = read_curated(spark, curated_root, "enrolments"), whole(spark, raw, "enrolment")
        assert now.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(now).isEmpty()
        return list(parsed), len(current_folders(spark, curated_root)["enrolments"])

    _land_enrolments(spark, raw, "a", [_record(1), _record(2), _record(None)])
    assert refresh() == (["all"], 1)
    assert refresh() == ([], 1)
    # Repeated rows, nulls and numbers in another spelling are already there.
    _land_enrolments(spark, raw, "b", [_record(2, "70.0"), _record(None), _record(3), _record(3)])
    assert refresh() == (["new"], 2)
    _land_enrolments(spark, raw, "c", [_record(4, reason="")])
    assert refresh() == (["new"], 1)
    # A batch that is written again takes its earlier rows with it.
    _land_enrolments(spark, raw, "b", [_record(5)])
    assert refresh() == (["all"], 1)
    assert read_curated(spark, curated_root, "enrolments").count() == 5


def test_headers_are_not_searched_in_landed_batches(spark, tmp_path, monkeypatch):
    searched = []
    monkeypatch.setattr(raw_zone, "_searched_headers", lambda _, files, names: searched.extend(files) or {})
    _land_enrolments(spark, str(tmp_path), "a", [_record(1)])
    _land_enrolments(spark, str(tmp_path), "b", [_record(2)])
    read = raw_zone.read_raw_csv(spark, str(tmp_path), "enrolment", KINDS["enrolment"])
    assert read.count() == 2 and not searched
    spark.range(3).write.csv(f"{tmp_path}/enrolment/elsewhere")
    assert raw_zone.read_raw_csv(spark, str(tmp_path), "enrolment", KINDS["enrolment"]).count() == 2
    assert searched and all("/elsewhere/" in file for file in searched)
