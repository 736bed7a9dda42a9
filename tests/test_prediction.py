"""Held-out accuracy of the outcome predictor on made-up rows carrying a signal."""

import datetime as dt

from pyspark.sql import functions as F

from campus_analytics.operators import prediction

ENROLMENT_DDL = (
    "Curso int, Codigo_Disciplina bigint, Periodo date, Matricula_Aluno bigint, Nota_Aluno float, "
    "Frequencia_Aluno int, Status string, Motivo_Reprovacao string"
)
ACTIVITY_DDL = (
    "Curso int, Codigo_Disciplina bigint, Periodo date, Matricula_Aluno bigint, Codigo_Atividade bigint, "
    "Nome_Atividade string, Valor_Atividade float, Nota_Obtida float"
)


def test_held_out_accuracy_beats_the_majority(spark):
    # Made-up records: students pass with at least 60% of activity points and 75% attendance.
    enrol, acts = [], []
    for student in range(400):
        for subject in (1, 2, 3):
            share = ((student * 37 + subject * 11) % 100) / 100
            attendance = 50 + (student * 13 + subject * 7) % 51
            status = "Aprovado" if share >= 0.6 and attendance >= 75 else "Reprovado"
            enrol.append((1, subject, dt.date(2024, 1, 1), student, 50.0, attendance, status, None))
            acts.append((1, subject, dt.date(2024, 1, 1), student, student * 10 + subject, "Trabalho", 30.0, 30.0 * share))
    enrolments = spark.createDataFrame(enrol, ENROLMENT_DDL)
    activities = spark.createDataFrame(acts, ACTIVITY_DDL)
    features = prediction.enrolment_features(enrolments, activities)
    held_out = F.col("Matricula_Aluno") % 4 == 0
    model = prediction.fit_outcome_model(features.where(~held_out))
    scored = prediction.predict_outcomes(features.where(held_out), model, learnt=False)
    accuracy = scored.agg(
        F.avg(((F.col("Status_Previsto") == "Aprovado").cast("int") == F.col("_passed")).cast("double"))
    ).first()[0]
    rate = features.agg(F.avg("_passed")).first()[0]
    assert accuracy >= 0.9 > max(rate, 1 - rate)


def test_a_record_does_not_see_its_own_outcome(spark):
    # Made-up records of one subject; only the first one's outcome differs between the two runs.
    def predicted(status):
        rows = [(1, 1, dt.date(2024, 1, 1), s, 50.0, 80, "Aprovado" if s % 2 else "Reprovado", None) for s in range(9)]
        rows[0] = (*rows[0][:6], status, None)
        activities = spark.createDataFrame([], ACTIVITY_DDL)
        found = prediction.predict_enrolment_outcome(spark.createDataFrame(rows, ENROLMENT_DDL), activities).collect()
        return {r.Matricula_Aluno: r.Prob_Aprovacao for r in found}

    failed, passed = predicted("Reprovado"), predicted("Aprovado")
    assert failed[0] == passed[0] and failed[1] < passed[1]


def test_every_enrolment_gets_a_prediction(spark, small_tables):
    from campus_analytics import jobs

    predicted = jobs.predict_enrolment_outcome(spark, small_tables)
    assert predicted.count() == jobs.dedupe_enrolment_rows(spark, small_tables).count()
    assert predicted.where("Prob_Aprovacao IS NULL OR Prob_Aprovacao < 0 OR Prob_Aprovacao > 1").count() == 0
