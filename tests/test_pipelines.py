"""Landing, publishing, curation, live aggregates and exports, checked by their laws."""

import json
import os

from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.operators import normalize, reports, routing, sketches
from campus_analytics.plans import curate, publish
from campus_analytics.schemas import ENROLMENT, KINDS, TOPIC_SCHEMA
from campus_analytics.sources import topic
from campus_analytics.sources.raw_zone import land_raw_csv, raw_files, read_raw_csv
from campus_analytics.sources.tables import curated
from campus_analytics.sources.topic import read_topic, stream_topic
from campus_analytics.streaming import ingest, live
from campus_analytics.workspace import new_run_dir


def _routed_union(spark, tables):
    parts = []
    for kind, job in (("student", jobs.route_students), ("subject", jobs.route_subjects),
                      ("enrolment", jobs.route_enrolments), ("activity", jobs.route_activities)):
        parts.append(job(spark, tables).select(F.lit(kind).alias("kind"), "partition", "offset"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_large_batches_are_kept_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic, "TASK_BYTES", 5_000)
    # Made-up enrolments, all in one file.
    values = [json.dumps({f.wire: str(i) for f in ENROLMENT}).encode() for i in range(400)]
    messages = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)
    messages.coalesce(1).write.parquet(f"{tmp_path}/topic")
    parts = topic.in_small_parts(spark.read.parquet(f"{tmp_path}/topic"))
    assert topic.message_bytes(parts)[0] < 2 * 5_000 and parts.exceptAll(messages).isEmpty()
    raw = f"{tmp_path}/raw"
    ingest.ingest_available(spark, f"{tmp_path}/topic", raw, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint")
    assert raw_files(spark, raw, "enrolment").count() >= sum(map(len, values)) // 5_000
    assert sorted(r.offset for r in ingest.read_landed(spark, raw).collect()) == list(range(400))


def test_backlog_lands_every_routed_record_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    landed = jobs.ingest_topic_backlog(spark, tables)
    expected = _routed_union(spark, tables)
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_raw_csv_round_trip_keeps_awkward_text(spark):
    root = new_run_dir(spark, "csv-test")
    # Made-up record values exercising commas, quotes, accents, line breaks and blanks.
    values = ["São Paulo, SP", 'a "quoted" word', "two\nlines", "", None, "  padded  ", "ç,\"\n"]
    spec = ENROLMENT
    rows = [tuple([v] * len(spec)) + ("0", str(i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, [f.wire for f in spec] + ["partition", "offset"])
    assert land_raw_csv(df, root, "enrolment", "t_0")
    back = read_raw_csv(spark, root, "enrolment", spec)
    got = {r.offset: r[0] for r in back.collect()}
    assert got == {i: v for i, v in enumerate(values)}
    assert not land_raw_csv(df.limit(0), root, "enrolment", "t_1")


def test_published_messages_route_back_to_the_input(spark, small_tables):
    enrolments = spark.read.parquet(f"{small_tables}/enrolments.parquet").drop("landed_at")
    values = publish.record_messages(enrolments, "enrolment")
    messages = values.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    routed = routing.route_enrolments(messages)
    assert routed.count() == enrolments.count()
    typed = routed.select(*[F.col(f.name) for f in ENROLMENT])
    from campus_analytics.functions.casting import typed_columns
    back = typed.select(*typed_columns(ENROLMENT))
    nonblank = enrolments.withColumn("Motivo_Reprovacao", F.nullif("Motivo_Reprovacao", F.lit("")))
    assert back.exceptAll(nonblank).count() == 0 and nonblank.exceptAll(back).count() == 0


def test_live_results_equal_batch_reports(spark, small_tables):
    normalized = jobs.normalize_enrolments(spark, small_tables)
    batch_rate = sorted(reports.pass_rate_by_course(normalized).collect())
    assert sorted(jobs.live_pass_rate_by_course(spark, small_tables).collect()) == batch_rate
    reasons = sorted(
        normalized.where(F.col("Motivo_Reprovacao").isNotNull())
        .groupBy("Motivo_Reprovacao").agg(F.count(F.lit(1)).alias("Qtde_Reprovados")).collect()
    )
    assert sorted(jobs.live_failure_reasons(spark, small_tables).collect()) == reasons
    counts = {r.category: r.messages for r in jobs.live_message_kind_counts(spark, small_tables).collect()}
    verdicts = jobs.validate_messages(spark, small_tables)
    assert counts.get("malformed", 0) + counts.get("unrouted", 0) + verdicts.where("verdict = 'routed'").count() \
        == verdicts.count()


def test_refresh_is_idempotent(spark, small_tables):
    first = sorted(jobs.refresh_curated_tables(spark, small_tables).collect())
    second = sorted(jobs.refresh_curated_tables(spark, small_tables).collect())
    assert first == second
    assert [r.table for r in first] == sorted(["courses", "students", "subjects", "enrolments", "activities"])
    assert spark.catalog.tableExists("enrolments")


def test_exported_reports_read_back_in_order(spark, small_tables):
    counts = {r.report: r.rows for r in jobs.run_all_reports(spark, small_tables).collect()}
    assert set(counts) == set(curate.REPORTS)
    enrolments = curated(spark, small_tables, "enrolments")
    assert counts["pass_rate_by_course"] == reports.pass_rate_by_course(enrolments).count()
    assert counts["top_students"] == 10


def test_approximate_distinct_students_within_two_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    enrolments = spark.read.parquet(f"{tables}/enrolments.parquet")
    exact = enrolments.agg(F.count_distinct("Matricula_Aluno")).first()[0]
    approx = sketches.approx_distinct_students(enrolments).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    exact_by = {r.Curso: r.n for r in enrolments.where("Curso IS NOT NULL").groupBy("Curso")
                .agg(F.count_distinct("Matricula_Aluno").alias("n")).collect()}
    approx_by = {r.Curso: r.Alunos_Aprox for r in sketches.approx_distinct_students_by_course(enrolments).collect()}
    assert set(approx_by) == set(exact_by)
    for course, n in exact_by.items():
        assert abs(approx_by[course] - n) <= 0.02 * n


def test_raw_batches_align_by_header_name(spark):
    root = new_run_dir(spark, "layout-test")
    spec = ENROLMENT
    wire = [f.wire for f in spec]
    in_order = spark.createDataFrame([tuple(f"a{i}" for i in range(len(spec))) + ("1", "10")], wire + ["partition", "offset"])
    reordered_cols = list(reversed(wire))[:-1] + ["offset", "partition"]
    reordered = spark.createDataFrame([tuple(f"b_{c}" for c in reordered_cols[:-2]) + ("11", "2")], reordered_cols)
    land_raw_csv(in_order, root, "enrolment", "x_0")
    land_raw_csv(reordered, root, "enrolment", "x_1")
    back = {r.offset: r for r in read_raw_csv(spark, root, "enrolment", spec).collect()}
    assert [back[10][w] for w in wire] == [f"a{i}" for i in range(len(spec))]
    missing = wire[0]
    assert back[11][missing] is None and back[11].partition == 2
    assert all(back[11][w] == f"b_{w}" for w in wire if w != missing)


def test_normalising_through_the_raw_zone_equals_direct_routing(spark, data_root):
    tables = os.path.join(data_root, "odd")
    topic = jobs._topic(spark, tables)
    for kind, job in (("student", jobs.normalize_students), ("enrolment", jobs.normalize_enrolments)):
        landed = job(spark, tables)
        direct = normalize.normalize_kind(routing.route(topic, kind), kind)
        assert landed.exceptAll(direct).count() == 0 and direct.exceptAll(landed).count() == 0


def test_live_aggregates_do_not_depend_on_batch_boundaries(spark, small_tables):
    run = new_run_dir(spark, "live-batches")
    topic = read_topic(spark, f"{small_tables}/topic_log.parquet")
    # Six files, one per micro-batch, so re-deliveries fall into different batches.
    topic.repartition(6, "offset").write.parquet(f"{run}/topic")
    stream = stream_topic(spark, f"{run}/topic", max_files_per_trigger=1)
    got = live.run_until_drained(
        spark, live.live_pass_rate_by_course(stream), ["Curso"], f"{run}/live", f"{run}/checkpoint"
    )
    expected = reports.pass_rate_by_course(normalize.normalize_kind(routing.route(topic, "enrolment"), "enrolment"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_standing_ingest_lands_on_an_interval(spark, small_tables):
    import time

    from campus_analytics.streaming.ingest import ingest_topic, read_landed

    run = new_run_dir(spark, "standing")
    query = ingest_topic(
        spark, small_tables, f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint",
        processing_time="1 second", file_pattern="topic_log.parquet",
    )
    try:
        deadline = time.time() + 120
        while query.lastProgress is None or query.lastProgress["numInputRows"] == 0:
            assert time.time() < deadline and query.exception() is None
            time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_landed(spark, f"{run}/raw").count() == _routed_union(spark, small_tables).count()


def test_publish_ingest_normalise_returns_the_distinct_input(spark, small_tables):
    from campus_analytics.streaming.ingest import ingest_available

    run = new_run_dir(spark, "round-trip")
    enrolments = spark.read.parquet(f"{small_tables}/enrolments.parquet")
    publish.publish_records(enrolments, "enrolment", topic="t", file_log=f"{run}/log")
    ingest_available(spark, f"{run}/log", f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint")
    landed = normalize.normalize_kind(read_raw_csv(spark, f"{run}/raw", "enrolment", ENROLMENT), "enrolment", "wire")
    expected = (
        enrolments.drop("landed_at")
        .withColumn("Motivo_Reprovacao", F.nullif("Motivo_Reprovacao", F.lit("")))
        .withColumn("Status", F.nullif("Status", F.lit("")))
        .distinct()
    )
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_exports_keep_report_order(spark, small_tables):
    import datetime as dt

    run = new_run_dir(spark, "export-order")
    students = curated(spark, small_tables, "students")
    enrolments = curated(spark, small_tables, "enrolments")
    activities = curated(spark, small_tables, "activities")
    curate.run_all_reports(spark, students, enrolments, activities, f"{run}/reports", dt.date(2026, 6, 30)).collect()
    for name, report in (
        ("pass_rate_by_course", reports.pass_rate_by_course(enrolments)),
        ("subjects_least_below_mean", reports.subjects_least_below_mean(activities)),
        ("top_students", reports.top_students(enrolments)),
    ):
        back = spark.read.schema(report.schema).option("header", "true").csv(f"{run}/reports/{name}")
        assert back.collect() == report.collect()


def test_reports_that_rank_the_same_totals_share_them(spark, tmp_path, monkeypatch):
    import datetime as dt

    # Made-up records, some without a subject, course, student, status or score.
    enrolments = spark.createDataFrame(
        [(1, 10, 5, 80.0, "Aprovado", None), (1, 10, 6, 20.0, "Reprovado", "nota"), (2, None, 5, None, "Aprovado", None),
         (None, 11, None, 50.0, None, None), (None, 11, 7, 50.0, "Aprovado", None), (1, 10, 5, 80.0, "Aprovado", None)],
        "Curso int, Codigo_Disciplina long, Matricula_Aluno long, Nota_Aluno float, Status string, Motivo_Reprovacao string",
    )
    activities = spark.createDataFrame(
        [(10, 5, 3.0), (10, 5, 3.0), (10, 6, None), (None, 6, 9.0), (11, None, 1.0)],
        "Codigo_Disciplina long, Matricula_Aluno long, Nota_Obtida float",
    )
    students = spark.createDataFrame(
        [(5, 1, None, dt.date(2020, 1, 1), None), (None, None, None, None, None)],
        "Matricula long, Curso int, Data_Nascimento date, Data_Ingresso date, Data_Conclusao date",
    )
    sharing, export = set(), curate.export_report

    def export_and_note(df, path):
        if "InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString():
            sharing.add(path.rsplit("/", 1)[1])
        export(df, path)

    monkeypatch.setattr(curate, "export_report", export_and_note)
    curate.run_all_reports(spark, students, enrolments, activities, str(tmp_path), dt.date(2026, 6, 30))
    inputs = {name: enrolments for name in curate.REPORTS if name.endswith(("_passes", "_failure_rate"))}
    inputs |= {name: activities for name in curate.REPORTS if name.endswith("_mean")}
    assert sharing == set(inputs) and len(inputs) == 8
    for name, df in inputs.items():
        report = getattr(reports, name)(df)
        assert "InMemoryRelation" not in report._jdf.queryExecution().withCachedData().toString()
        back = spark.read.schema(report.schema).option("header", "true").csv(f"{tmp_path}/{name}")
        assert back.collect() == report.collect()


def test_readers_of_live_results_always_find_a_whole_state(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "MOST_FOLDERS", 2)
    read_topic(spark, f"{small_tables}/topic_log.parquet").repartition(5).write.parquet(f"{tmp_path}/source")
    counts = live.live_message_kind_counts(stream_topic(spark, f"{tmp_path}/source", max_files_per_trigger=1))
    query = live.keep_current(counts, ["category"], f"{tmp_path}/live", f"{tmp_path}/checkpoint")
    seen = []
    while query.isActive:
        try:
            rows = live.read_current(spark, ["category"], f"{tmp_path}/live").collect()
        except LookupError:
            # Nothing is there before the first batch ends.
            assert not seen
            continue
        assert len({r.category for r in rows}) == len(rows)
        seen.append(sum(r.messages for r in rows))
    final = live.read_current(spark, ["category"], f"{tmp_path}/live")
    assert seen == sorted(seen) and query.exception() is None
    assert sorted(final.collect()) == sorted(jobs.live_message_kind_counts(spark, small_tables).collect())
