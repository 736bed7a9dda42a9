"""Publishing records to the topic as keyless JSON messages under wire names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.schemas import KINDS
from campus_analytics.sources.raw_zone import is_missing_folder

JSON_OPTIONS = {"dateFormat": "dd/MM/yyyy", "ignoreNullFields": "false"}


def record_messages(records: DataFrame, kind: str) -> DataFrame:
    """One JSON text per row: the kind's wire keys, nulls kept as JSON null, dates dd/MM/yyyy."""
    spec = KINDS[kind]
    body = F.struct(*[F.col(f.name).alias(f.wire) for f in spec])
    return records.select(F.to_json(body, JSON_OPTIONS).alias("value"))


def _next_offset(spark: SparkSession, file_log: str) -> int:
    try:
        last = spark.read.parquet(file_log).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return 0
    return 0 if last is None else last + 1


def publish_records(
    records: DataFrame,
    kind: str,
    *,
    topic: str,
    file_log: str | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Send each row as one message; returns the messages with the topic's columns.

    With ``kafka_options`` the rows go to a Kafka topic; with ``file_log`` they
    are appended to a Parquet message log with the same columns, each task
    writing its own partition with increasing offsets after those already in the log.
    One publisher writes to a log at a time.
    """
    # The lower 33 bits of the id count the rows of a task.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    messages = record_messages(records, kind).select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (position + (_next_offset(records.sparkSession, file_log) if file_log else 0)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if kafka_options is not None:
        messages.select("key", "value").write.format("kafka").options(topic=topic, **kafka_options).save()
    if file_log is not None:
        messages.write.mode("append").parquet(file_log)
    return messages
