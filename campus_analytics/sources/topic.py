"""Reading the message topic.

In production the topic is a Kafka topic read from its earliest offsets. The
same columns can come from a directory of Parquet files holding the messages
(a file log), which is how the pipeline runs where no broker is reachable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.messages import decoded_text
from campus_analytics.schemas import TOPIC_SCHEMA

# What one streaming batch reads at most, so that a failure repeats one batch and not a whole backlog.
BATCH_BYTES = 16 << 30
BATCH_MESSAGES = 50_000_000
# What one task gets at most of messages that are kept in memory.
TASK_BYTES = 32 << 20


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a source that arrives in fewer partitions than the cluster has cores.

    Parsing JSON is CPU-bound; a message log held in a few large files would
    otherwise be parsed by a few tasks. Sources already split finer than the
    default parallelism are left alone, so at scale this adds no shuffle.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the source as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def message_bytes(messages: DataFrame) -> tuple[int, int]:
    """Size of the values in the largest partition, and in all."""
    sizes = messages.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("value")).alias("size"))
    largest, total = sizes.agg(F.max("size"), F.sum("size")).first()
    return largest or 0, total or 0


def in_small_parts(messages: DataFrame) -> DataFrame:
    """Messages in partitions of about ``TASK_BYTES`` at most, and no fewer than the cluster has cores.

    Spark splits a log by its compressed size, so that a partition may hold many times as much.
    """
    spark = messages.sparkSession
    largest, total = message_bytes(messages)
    if largest <= TASK_BYTES:
        return spread(messages, spark)
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        # Remote sessions do not tell.
        cores = 1
    return messages.repartition(max(cores, math.ceil(total / TASK_BYTES)))


def read_topic(spark: SparkSession, source: str, *, kafka_options: dict | None = None) -> DataFrame:
    """Batch read of every message from the earliest offset of each partition."""
    if kafka_options is not None:
        options = {"startingOffsets": "earliest", "endingOffsets": "latest", **kafka_options}
        return spark.read.format("kafka").options(**options).load()
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(source), spark)


def either_file_or_folder(path: str) -> str:
    """``path`` as a pattern that only it matches: Spark streams a folder or a pattern, but no single file."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_topic(
    spark: SparkSession,
    source: str,
    *,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Streaming read from the earliest offsets; progress is kept by the query's checkpoint.

    A file log is a directory of Parquet message files; ``file_pattern``
    restricts it to the files whose names match. A batch reads up to ``BATCH_BYTES``
    of files, or ``max_files_per_trigger`` if given, and from Kafka ``BATCH_MESSAGES``
    unless ``kafka_options`` says otherwise.
    """
    if kafka_options is not None:
        return (
            spark.readStream.format("kafka")
            .options(**{"startingOffsets": "earliest", "maxOffsetsPerTrigger": BATCH_MESSAGES, **kafka_options})
            .load()
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Position, time and UTF-8 text of each message; text is null for invalid bytes."""
    return messages.select(
        "partition", "offset", "timestamp", decoded_text(F.col("value")).alias("text")
    )
