"""Standing aggregates over the topic, kept current after every micro-batch.

Enrolment records are routed and typed as in the batch normaliser, and
re-deliveries are removed with streaming deduplication on the whole typed
row, whose state is spread over the state store by the hash of the row. The
aggregate state is one row per group. Each batch adds the groups it changed to a
curated snapshot, from which readers take the latest row of each group. They see
the state after some whole batch, also while the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campus_analytics.functions.casting import typed_columns
from campus_analytics.operators.reports import PASSED
from campus_analytics.operators.routing import judge_messages, kind_counts, routed_fields
from campus_analytics.schemas import ENROLMENT
from campus_analytics.sources.curated_zone import current_folders, read_curated, write_curated

RESULT, BATCH = "result", "_batch"
MOST_FOLDERS = 16


def distinct_enrolment_stream(messages: DataFrame) -> DataFrame:
    records = routed_fields(judge_messages(messages), "enrolment")
    return records.select(*typed_columns(ENROLMENT)).dropDuplicates()


def live_pass_rate_by_course(messages: DataFrame) -> DataFrame:
    return (
        distinct_enrolment_stream(messages)
        .groupBy("Curso")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Status") == PASSED).alias("k"))
        .select("Curso", F.expr("(k * 100) div n").alias("MediaAprovacao"))
    )


def live_failure_reasons(messages: DataFrame) -> DataFrame:
    return (
        distinct_enrolment_stream(messages)
        .where(F.col("Motivo_Reprovacao").isNotNull())
        .groupBy("Motivo_Reprovacao")
        .agg(F.count(F.lit(1)).alias("Qtde_Reprovados"))
    )


def live_grade_averages(messages: DataFrame) -> DataFrame:
    """Records and mean grade of every student and of every course."""
    level = F.explode(
        F.array(
            F.struct(F.lit("aluno").alias("Nivel"), F.col("Matricula_Aluno").alias("Codigo")),
            F.struct(F.lit("curso").alias("Nivel"), F.col("Curso").cast("bigint").alias("Codigo")),
        )
    )
    return (
        distinct_enrolment_stream(messages)
        .select(level.alias("of"), "Nota_Aluno")
        .where(F.col("of.Codigo").isNotNull())
        .groupBy("of.Nivel", "of.Codigo")
        .agg(F.count("*").alias("Registros"), F.avg("Nota_Aluno").alias("Media_Nota"))
    )


def live_message_kind_counts(messages: DataFrame) -> DataFrame:
    return kind_counts(judge_messages(messages))


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each group from the last batch that changed it."""
    values = [c for c in changes.columns if c not in keys]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_last"))
    return last.select(*[F.col(c) if c in keys else F.col(f"_last.{c}") for c in changes.columns])


def keep_current(
    result: DataFrame, keys: list[str], live_root: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate with one row per ``keys`` and keep its result under ``live_root`` current.

    After ``MOST_FOLDERS`` batches the changes so far are joined into one folder.
    """

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        folders = current_folders(batch.sparkSession, live_root).get(RESULT, [])
        if len(folders) < MOST_FOLDERS:
            write_curated({RESULT: changed}, live_root, {RESULT: folders})
        else:
            write_curated({RESULT: _latest(read_curated(batch.sparkSession, live_root, RESULT).union(changed), keys)}, live_root)

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add_changes)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, keys: list[str], live_root: str) -> DataFrame:
    """The result of a standing aggregate after its last complete batch."""
    return _latest(read_curated(spark, live_root, RESULT), keys).drop(BATCH)


def run_until_drained(spark: SparkSession, result: DataFrame, keys: list[str], live_root: str, checkpoint: str) -> DataFrame:
    query = keep_current(result, keys, live_root, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current(spark, keys, live_root)
