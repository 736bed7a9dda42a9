"""Boundary cases of the academic rules, casts and order-dependent operators."""

import datetime as dt
import random

from pyspark.sql import functions as F

from campus_analytics.functions.casting import cast_text
from campus_analytics.operators import normalize, reports, rules, windows
from campus_analytics.schemas import COURSE_SHEET

ENROLMENT_DDL = (
    "Curso int, Codigo_Disciplina bigint, Periodo date, Matricula_Aluno bigint, Nota_Aluno float, "
    "Frequencia_Aluno int, Status string, Motivo_Reprovacao string"
)
ACTIVITY_DDL = (
    "Curso int, Codigo_Disciplina bigint, Periodo date, Matricula_Aluno bigint, Codigo_Atividade bigint, "
    "Nome_Atividade string, Valor_Atividade float, Nota_Obtida float"
)
D = dt.date(2024, 1, 1)


def test_outcome_boundaries(spark):
    cases = [
        (70.0, 75, "Aprovado", None),
        (69.0, 75, "Exame Especial", None),
        (30.0, 75, "Exame Especial", None),
        (29.0, 75, "Reprovado", "nota"),
        (100.0, 74, "Reprovado", "frequência"),
        (29.0, 74, "Reprovado", "frequência"),
        (None, 80, None, None),
        (50.0, None, None, None),
    ]
    rows = [(1, 1, D, i, g, a, None, None) for i, (g, a, _, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, ENROLMENT_DDL)
    got = {r.Matricula_Aluno: (r.Status_Calculado, r.Motivo_Calculado) for r in rules.classify_outcomes(df).collect()}
    for i, (_, _, status, reason) in enumerate(cases):
        assert got[i] == (status, reason)


def test_outcome_audit_is_exact(spark):
    rows = [
        (1, 1, D, 1, 80.0, 90, "Aprovado", ""),
        (1, 1, D, 2, 80.0, 90, "aprovado", None),
        (1, 1, D, 3, 50.0, 60, "Reprovado", "frequência"),
        (1, 1, D, 4, 50.0, 60, "Reprovado", "frequência"),
        (1, 1, D, 5, None, 60, "Reprovado", "frequência"),
    ]
    df = spark.createDataFrame(rows, ENROLMENT_DDL)
    flagged = {r.Matricula_Aluno for r in rules.outcome_consistency_audit(df).collect()}
    assert flagged == {2, 3}


def test_completion_on_29_february(spark):
    df = spark.createDataFrame(
        [(1, 5, dt.date(2020, 2, 29), "Ativo")], "Matricula bigint, Curso int, Data_Ingresso date, Status_Matricula string"
    )
    row = rules.derive_completion(df, dt.date(2022, 2, 28)).first()
    assert row.Data_Prevista_Calculada == dt.date(2022, 2, 28)
    assert row.Data_Conclusao_Calculada == dt.date(2022, 2, 28)
    assert row.Status_Calculado == "Finalizado"


def test_contacts_keep_accents_and_spaces(spark):
    df = spark.createDataFrame([(1, "Ana Júlia da Luz"), (2, "Ana  Luz "), (3, None)], "Matricula bigint, Nome string")
    got = {r.Matricula: r.Email_Calculado for r in rules.derive_contacts(df, "example.edu").collect()}
    assert got == {1: "ana.júlia.da.luz@example.edu", 2: "ana..luz.@example.edu", 3: None}


def test_activity_points_by_kind(spark):
    df = spark.createDataFrame(
        [(1, "Exercício 1"), (2, "Trabalho 2"), (3, "Avaliação 3"), (4, "exercício 4"), (5, "Trabalho"), (6, None)],
        "Codigo_Atividade bigint, Nome_Atividade string",
    )
    got = {r.Codigo_Atividade: (r.Tipo_Atividade, r.Valor_Calculado, r.Nome_Calculado)
           for r in rules.assign_activity_points(df).collect()}
    assert got[1] == ("Exercício", 20.0, "Exercício 1")
    assert got[2] == ("Trabalho", 30.0, "Trabalho 2")
    assert got[3][1] == 50.0 and got[4][1] == 50.0
    assert got[5] == ("Trabalho", 30.0, "Trabalho 5")
    assert got[6] == (None, 50.0, None)


def test_unique_subject_names(spark):
    df = spark.createDataFrame(
        [(5, 1, "Web banco de dados"), (3, 1, "WEB Banco de Dados"), (4, 1, "Web  banco de dados"), (9, 2, None)],
        "Codigo_Disciplina bigint, Curso int, Nome_Disciplina string",
    )
    got = {(r.Curso, r.Nome_Normalizado): r.Codigo_Disciplina for r in rules.unique_subject_names(df).collect()}
    assert got == {(1, "Web banco de dados"): 3, (1, "Web  banco de dados"): 4}


def _activities(spark, points, subject=1):
    rows = [(1, subject, D, 10, i + 1, f"x {i}", p, 1.0) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, ACTIVITY_DDL)


def test_points_budget_stops_at_first_overflow(spark):
    kept = windows.cap_activity_points(_activities(spark, [50.0, 30.0, 20.0, 20.0]))
    assert [r.Codigo_Atividade for r in kept.orderBy("Codigo_Atividade").collect()] == [1, 2]
    kept = windows.cap_activity_points(_activities(spark, [50.0, 20.0, 50.0, 20.0]))
    assert [r.Codigo_Atividade for r in kept.orderBy("Codigo_Atividade").collect()] == [1, 2]


def test_points_budget_is_exact_across_buckets(spark):
    points = [10.0, -5.0, 20.0, 30.0, 40.0, 10.0, 1.0] * 3
    df = _activities(spark, points).union(_activities(spark, [60.0, 30.0, 20.0], subject=2))
    small = windows.cap_activity_points(df, buckets=12).collect()
    whole = windows.cap_activity_points(df, buckets=1).collect()
    assert sorted(small) == sorted(whole)
    total, expected = 0.0, []
    for i, p in enumerate(points):
        total += p
        if total >= 100:
            break
        expected.append(i + 1)
    assert sorted(r.Codigo_Atividade for r in small if r.Codigo_Disciplina == 1) == expected


def test_ids_are_consecutive_whatever_the_bucketing(spark):
    df = _activities(spark, [20.0] * 25).union(_activities(spark, [30.0] * 5, subject=7))
    small = windows.assign_activity_ids(df, buckets=10)
    whole = windows.assign_activity_ids(df, buckets=1)
    assert sorted(small.collect()) == sorted(whole.collect())
    assert sorted(r.Numero for r in small.collect()) == list(range(1, 31))


def test_buckets_stay_even_with_far_off_and_missing_ids(spark):
    ids = [None] * 400 + list(range(400)) + [10**15]
    df = spark.createDataFrame(list(zip(ids, range(len(ids)))), "id long, n long")
    numbered = windows.sequential_ids(df, ["id", "n"], buckets=8)
    assert [r.n for r in numbered.orderBy("Numero").collect()] == list(range(len(ids)))
    sizes = [r["count"] for r in windows._in_buckets(df, [], ["id", "n"], 8).groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(ids) / 8


def test_rows_without_a_group_are_numbered_and_capped_too(spark):
    df = spark.createDataFrame([(None, 1, 60.0), (None, 2, 50.0), (1, 1, 10.0)], "g int, o long, p double")
    numbered = windows.sequential_ids(df, ["o"], id_col="n", groups=["g"], buckets=2).collect()
    assert sorted((r.g or 0, r.o, r.n) for r in numbered) == [(0, 1, 1), (0, 2, 2), (1, 1, 1)]
    kept = windows.running_total_below(df, ["g"], ["o"], "p", 100.0, buckets=2).collect()
    assert sorted((r.g or 0, r.o) for r in kept) == [(0, 1), (1, 1)]


def test_casts(spark):
    values = ["12.75", " 7 ", "7.0", "-3.9", "+4", "", "n/d", "1e3", "12,5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(cast_text(F.col("v"), "int").alias("i")).collect()]
    assert got == [12, 7, 7, -3, 4, None, None, None, None, None]
    floats = [r.f for r in df.select(cast_text(F.col("v"), "float").alias("f")).collect()]
    assert floats[:5] == [12.75, 7.0, 7.0, -3.9000000953674316, 4.0] and floats[5:] == [None] * 5
    dates = ["31/01/2020", "", "31/02/2020", "01-02-2020", "1/2/2020", "2024-02-01", "29/02/2024"]
    ddf = spark.createDataFrame([(v,) for v in dates], "v string")
    got = [r.d for r in ddf.select(cast_text(F.col("v"), "date").alias("d")).collect()]
    assert got == [dt.date(2020, 1, 31), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_course_sheet_rows_merge_after_casting(spark):
    headers = [f.wire for f in COURSE_SHEET]
    rows = [("1", "Física", "8", "60", "5", "40"), ("1.0", "Física", " 8 ", "60", "5", "40"),
            ("1", "Física II", "8", "60", "5", "40"), ("", "X", "n/d", "", "5", "40")]
    df = spark.createDataFrame(rows, headers)
    out = normalize.normalize_course_sheet(df).collect()
    assert len(out) == 3


def test_rates_truncate_and_rank_with_tie_breaks(spark):
    rows = [(1, 1, D, 1, 80.0, 90, "Aprovado", None), (1, 1, D, 2, 80.0, 90, "Aprovado", None),
            (1, 1, D, 3, 50.0, 90, "Exame Especial", None)]
    rows += [(2, 10 + i, D, 100 + i, 80.0, 90, "Reprovado", None) for i in range(11)]
    df = spark.createDataFrame(rows, ENROLMENT_DDL)
    rate = {r.Curso: r.MediaAprovacao for r in reports.pass_rate_by_course(df).collect()}
    assert rate[1] == 66
    top = [r.Codigo_Disciplina for r in reports.subjects_highest_failure_rate(df).collect()]
    assert top == list(range(10, 20))


def test_score_shares_keep_equal_and_null_in_denominator(spark):
    rows = [(1, 1, D, 1, i, "x", 50.0, s) for i, s in enumerate([10.0, 20.0, 30.0, None])]
    df = spark.createDataFrame(rows, ACTIVITY_DDL)
    above = reports.subjects_most_above_mean(df).first()
    below = reports.subjects_most_below_mean(df).first()
    assert above.PercentualAcimaDaMedia == 25.0 and below.PercentualAbaixoDaMedia == 25.0


def test_age_bands_cover_every_age(spark):
    as_of = dt.date(2026, 6, 30)
    births = [2026 - a for a in (17, 18, 25, 26, 30, 31, 35, 36, 40, 41, 50, 51, 60, 61)] + [None]
    df = spark.createDataFrame([(dt.date(y, 1, 1) if y else None,) for y in births], "b date")
    labels = [r.l for r in df.select(reports.age_band(F.col("b"), as_of).alias("l")).collect()]
    other = "Acima de 61 anos (adulto idoso)"
    assert labels[0] == other and labels[-1] == other and labels[-2] == other
    assert labels[1] == labels[2] == "18 a 25 anos (pré-adulto)"
    assert labels[11] == labels[12] == "51 a 60 anos (adulto médio III)"


def test_grouped_numbering_matches_a_plain_window(spark):
    from pyspark.sql import Window

    rows = [(g, o) for g in (0, 1, 2) for o in range(0, 40 * (g + 1), 3)]
    df = spark.createDataFrame(rows, "g int, o bigint")
    numbered = windows.sequential_ids(df, ["o"], id_col="n", groups=["g"], buckets=15)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("bigint"))
    assert sorted(numbered.collect()) == sorted(plain.collect())


def test_contacts_from_name_parts(spark):
    people = spark.createDataFrame(
        [("Ana Júlia", "da Luz", "Campina Grande", "PB")], "first_name string, last_name string, city string, state string"
    )
    row = rules.contacts_from_parts(people, "example.edu").first()
    assert (row.Nome, row.Email, row.Endereco) == (
        "Ana Júlia da Luz", "ana.júlia.da.luz@example.edu", "Campina Grande, PB"
    )


def test_unique_students_by_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "Matricula bigint, Nome string")
    assert reports.unique_student_count(df).first()[0] == 3
    assert reports.unique_student_count(df, by_key=True).first()[0] == 2


def test_points_budget_with_repeats_negative_points_and_missing_ids(spark):
    draw = random.Random(4)
    rows = []
    for subject in (1, 2, 3, None):
        values = [20.0, 30.0, 50.0, 0.5] + ([-40.0, -5.0] if subject == 2 else [])
        for i in range(400):
            row = (subject, draw.choice([None, *range(i, 5000, 700)]), i, draw.choice(values))
            rows += [row] * draw.choice([1, 1, 3])
    columns = "Codigo_Disciplina long, Codigo_Atividade long, Matricula_Aluno long, Valor_Atividade float"
    table = spark.createDataFrame(rows, columns).selectExpr(
        "*", "current_date() Periodo", "1 Curso", "'x' Nome_Atividade", "1f Nota_Obtida", "current_timestamp() landed_at"
    )
    kept = windows.cap_activity_points(table).drop("Acumulado").collect()
    expected = []
    for subject in (1, 2, 3, None):
        total = 0.0
        for row in sorted({r for r in rows if r[0] == subject}, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
            total += row[3]
            if total >= 100:
                break
            expected.append(row)
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)
    narrowed = windows._within_reach(table, "Codigo_Disciplina", "Codigo_Atividade", "Valor_Atividade", 100.0)
    assert narrowed.where("Codigo_Disciplina = 1").count() < 400 < narrowed.where("Codigo_Disciplina = 2").count()
