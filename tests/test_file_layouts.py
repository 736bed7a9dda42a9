"""Inputs in other layouts than the usual one: part files, foreign columns, unusual numbers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.operators import reports, routing
from campus_analytics.schemas import ENROLMENT
from campus_analytics.sources.raw_zone import CSV_WRITE, read_raw_csv


@pytest.fixture(scope="module")
def tables_in_parts(spark, small_tables, tmp_path_factory):
    """The tables with the topic as a folder of three part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in os.listdir(small_tables):
        if name != "topic_log.parquet":
            os.symlink(os.path.join(small_tables, name), folder / name)
    spark.read.parquet(f"{small_tables}/topic_log.parquet").repartition(3).write.parquet(str(folder / "topic_log.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [jobs.ingest_topic_backlog, jobs.normalize_enrolments, jobs.live_message_kind_counts])
def test_the_topic_may_be_a_folder(spark, small_tables, tables_in_parts, job):
    whole, parts = job(spark, small_tables), job(spark, tables_in_parts)
    assert whole.count() > 0
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_raw_files_with_other_columns(spark, tmp_path):
    names = [f.wire for f in ENROLMENT]
    usual = spark.createDataFrame([("1",) * len(names) + ("0", "1")], [*names, "partition", "offset"])
    layouts = {
        "usual": usual,
        "reordered": usual.select(*reversed(usual.columns)).withColumn("offset", F.lit("2")),
        "missing": usual.drop("Status").withColumn("offset", F.lit("3")),
        "wider": usual.select(*[F.lit("x").alias(f"new {i}") for i in range(20)], *usual.columns).withColumn("offset", F.lit("4")),
    }
    for name, rows in layouts.items():
        rows.write.options(**CSV_WRITE).csv(f"{tmp_path}/enrolment/batch={name}")
    found = read_raw_csv(spark, str(tmp_path), "enrolment", ENROLMENT)
    assert sorted((r.offset, r.Status, r.Curso) for r in found.collect()) == [(1, "1", "1"), (2, "1", "1"), (3, None, "1"), (4, "1", "1")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def _messages(spark, values):
    rows = [(v.encode(), 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


def test_numbers_keep_their_spelling(spark):
    # Made-up values in the place of one field of an enrolment message.
    cases = {
        "202300000001.0": "202300000001.0", "12.50": "12.50", "-1e2": "-1e2", "NaN": "NaN", '"\\"NaN\\""': '"NaN"',
        '{"a":[1,2]}': '{"a":[1,2]}', '"a 1.50, b"': "a 1.50, b", "null": None, "true": "true", "-Infinity": "-Infinity",
    }
    others = ", ".join(f'"{f.wire}": 1.0' for f in ENROLMENT if f.wire != "Status")
    found = routing.route_enrolments(_messages(spark, [f'{{{others}, "Status": {value}}}' for value in cases])).collect()
    assert {r.offset: r.Status for r in found} == dict(enumerate(cases.values()))
    assert {r.Curso for r in found} == {"1.0"}


def test_foreign_numbers_are_malformed(spark):
    values = ["-INF", "[+INF]", "+Infinity", '"-INF"', "1" * 1500, "Infinity"]
    verdicts = {r.offset: r.verdict for r in routing.validate_messages(_messages(spark, values)).collect()}
    assert [verdicts[i] for i in range(6)] == ["malformed"] * 3 + ["unrouted"] * 3


def test_a_band_with_only_missing_scores_counts_no_high_ones(spark):
    students = spark.createDataFrame([(1, dt.date(2000, 1, 1)), (2, dt.date(1980, 1, 1))], "Matricula bigint, Data_Nascimento date")
    activities = spark.createDataFrame([(1, None), (2, 5.0), (2, 9.0)], "Matricula_Aluno bigint, Nota_Obtida float")
    found = reports.grade_levels_by_age_band(students, activities, dt.date(2026, 6, 30)).collect()
    assert [(r.TotalNotasAltas, r.TotalNotasBaixas) for r in found] == [(0, 1), (1, 1)]
