"""Predicting enrolment outcomes ahead of the final grade.

Two signals exist before a term's final grade: attendance, which accrues
during the term (the outcome rule fails anyone below 75%), and the share of
activity points the student obtained in the subject that term. The model is a smoothed
lookup table learnt from enrolment records whose outcome is known: the pass
rate per (subject, attendance band, activity band), shrunk toward the rate
per (subject, attendance band), that toward the rate per attendance band, and
that toward the overall rate, so thin cells fall back on broader evidence. A
record's own outcome is taken out of every count before it is scored.

Learning is a few grouped aggregations whose outputs are bounded by
subjects x bands; scoring joins those small tables onto the records, and
adaptive execution broadcasts them once their size is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.reports import PASSED

ACTIVITY_BANDS = 10
PRIOR_WEIGHT = 5.0
TERM = ["Matricula_Aluno", "Codigo_Disciplina", "Periodo"]
NO_DATA = -1


def activity_performance(activities: DataFrame) -> DataFrame:
    """Per (student, subject, term): graded activities and the share of their points obtained."""
    graded = activities.where(
        F.col("Nota_Obtida").isNotNull()
        & (F.col("Valor_Atividade") > 0)
        & F.col("Matricula_Aluno").isNotNull()
        & F.col("Codigo_Disciplina").isNotNull()
    )
    share = F.sum("Nota_Obtida") / F.sum("Valor_Atividade")
    return graded.groupBy(*TERM).agg(F.count(F.lit(1)).alias("Atividades"), share.alias("Aproveitamento"))


def attendance_band(attendance: Column) -> Column:
    """Below the 75% minimum, then 75-84, 85-94 and 95 or more; unknown is -1."""
    return (
        F.when(attendance.isNull(), NO_DATA)
        .when(attendance < 75, 0)
        .when(attendance < 85, 1)
        .when(attendance < 95, 2)
        .otherwise(3)
    )


def enrolment_features(enrolments: DataFrame, activities: DataFrame) -> DataFrame:
    """Each enrolment record with its attendance band, activity share and its band."""
    performance = activity_performance(activities)
    share = F.col("Aproveitamento")
    share_band = F.when(share.isNull(), NO_DATA).otherwise(
        F.least(F.lit(ACTIVITY_BANDS - 1), F.greatest(F.lit(0), F.floor(share * ACTIVITY_BANDS)))
    )
    return (
        enrolments.join(performance, TERM, "left")
        .withColumn("_att", attendance_band(F.col("Frequencia_Aluno")))
        .withColumn("_act", share_band.cast("int"))
        .withColumn("_passed", F.when(F.col("Status").isNotNull(), (F.col("Status") == PASSED).cast("int")))
    )


def _cell_rates(labelled: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return labelled.groupBy(*keys).agg(
        F.sum("_passed").alias(f"{prefix}_k"), F.count(F.lit(1)).alias(f"{prefix}_n")
    )


def fit_outcome_model(features: DataFrame) -> tuple[Column, DataFrame, DataFrame, DataFrame]:
    """Overall counts (a scalar) and pass counts per nested cell, from known outcomes."""
    labelled = features.where(F.col("_passed").isNotNull())
    overall = labelled.agg(F.struct(F.coalesce(F.sum("_passed"), F.lit(0)).alias("k"), F.count("*").alias("n"))).scalar()
    return (
        overall,
        _cell_rates(labelled, ["_att"], "_a"),
        _cell_rates(labelled, ["Codigo_Disciplina", "_att"], "_s"),
        _cell_rates(labelled, ["Codigo_Disciplina", "_att", "_act"], "_c"),
    )


def _others(k: Column, n: Column) -> tuple[Column, Column]:
    """Passes and records of a cell without the record being scored, whose outcome must not tell on itself."""
    own = F.when(F.col("_learnt"), F.col("_passed"))
    return F.coalesce(k, F.lit(0)) - F.coalesce(own, F.lit(0)), F.coalesce(n, F.lit(0)) - own.isNotNull().cast("int")


def _shrink(prefix: str, prior: Column) -> Column:
    k, n = _others(F.col(f"{prefix}_k"), F.col(f"{prefix}_n"))
    return (k + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)


def predict_outcomes(features: DataFrame, model, learnt: bool = True) -> DataFrame:
    """Score records; ``learnt`` tells whether the model was fitted to these very records."""
    overall, by_att, by_subject, by_cell = model
    scored = (
        features.withColumn("_learnt", F.lit(learnt)).join(by_att, ["_att"], "left")
        .join(by_subject, ["Codigo_Disciplina", "_att"], "left")
        .join(by_cell, ["Codigo_Disciplina", "_att", "_act"], "left")
    )
    k, n = _others(overall["k"], overall["n"])
    p_att = _shrink("_a", F.when(n > 0, k / n).otherwise(0.5))
    p_subject = _shrink("_s", p_att)
    probability = _shrink("_c", p_subject)
    return scored.select(
        *TERM,
        "Frequencia_Aluno",
        "Atividades",
        "Aproveitamento",
        probability.alias("Prob_Aprovacao"),
        F.when(probability >= 0.5, F.lit("Aprovado")).otherwise(F.lit("Não aprovado")).alias("Status_Previsto"),
        "_passed",
    )


def predict_enrolment_outcome(enrolments: DataFrame, activities: DataFrame) -> DataFrame:
    """Pass probability and predicted outcome of every enrolment record."""
    features = enrolment_features(enrolments, activities)
    return predict_outcomes(features, fit_outcome_model(features)).drop("_passed")
