"""Checkpointed ingest of the topic into the raw zone.

One streaming query reads the topic once and, per micro-batch, judges every
message, lands each kind's records as a headed CSV batch in the kind's raw
folder and writes the malformed and unrouted messages to a quarantine table.

Exactly-once landing comes from idempotent writes: a batch's folders are named
by the query id (stable across restarts of one checkpoint) and the batch id,
and are written with overwrite. Spark records a batch's offsets before running
it and commits them only after the handler returns, so a batch interrupted
half-way is replayed with the same messages and replaces its partial output.
The same query runs once over the backlog (``available_now``), or stands and
fires on an interval.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campus_analytics.concurrency import run_concurrently
from campus_analytics.operators.routing import ROUTED, judge_for_reuse, quarantine, routed_fields
from campus_analytics.schemas import KINDS
from campus_analytics.sources.raw_zone import is_missing_folder, land_raw_csv, read_raw_csv
from campus_analytics.sources.topic import in_small_parts, stream_topic
from campus_analytics.streaming.erased import STUDENT_ID, erased_students, mentions, raw_digest

# Beside the batches of the quarantine: positions of messages that have left it.
TAKEN_OUT = "taken_out"


class BatchLander:
    """foreachBatch handler that lands one micro-batch of messages; ``landed`` counts the rows per kind.

    ``kinds`` restricts what is landed. Records of other kinds are passed over for
    good, as the read position moves on, so a lasting lake must land all kinds.
    Nothing is landed of the students listed under ``erased_root``.
    """

    def __init__(
        self, raw_root: str, quarantine_root: str, checkpoint: str, kinds: Iterable[str] = tuple(KINDS),
        erased_root: str | None = None,
    ):
        self.raw_root = raw_root.rstrip("/")
        self.quarantine_root = quarantine_root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.kinds = tuple(kinds)
        self.erased_root = erased_root
        self.landed: Counter[str] = Counter()
        self._query_id: str | None = None

    def query_id(self, spark: SparkSession) -> str:
        """Id of the query owning the checkpoint; the same after every restart."""
        if self._query_id is None:
            meta = spark.read.json(f"{self.checkpoint}/metadata").first()
            self._query_id = meta["id"]
        return self._query_id

    def batch_tag(self, spark: SparkSession, batch_id: int) -> str:
        return f"{self.query_id(spark)}_{batch_id}"

    def _erased(self, batch: DataFrame) -> DataFrame | None:
        """The students to pass over, or None if there are none."""
        erased = erased_students(batch.sparkSession, self.erased_root) if self.erased_root else None
        return None if erased is None or erased.isEmpty() else erased

    def _records(self, judged: DataFrame, kind: str, erased: DataFrame | None) -> DataFrame:
        rows = routed_fields(judged, kind, names="wire").select(
            *[F.col(f"`{f.wire}`") for f in KINDS[kind]], "partition", "offset"
        )
        return rows if erased is None or kind not in STUDENT_ID else rows.join(erased, raw_digest(kind) == F.col("digest"), "left_anti")

    def land_kind(self, judged: DataFrame, kind: str, tag: str, known_nonempty: bool = False, erased: DataFrame | None = None) -> bool:
        return land_raw_csv(self._records(judged, kind, erased), self.raw_root, kind, tag, check_empty=not known_nonempty)

    def land_quarantine(self, judged: DataFrame, tag: str, known_nonempty: bool = False, erased: DataFrame | None = None) -> bool:
        rejected = quarantine(judged)
        if erased is not None:
            rejected = rejected.join(mentions(rejected, erased), ["partition", "offset"], "left_anti").select(*rejected.columns)
        if not known_nonempty and rejected.isEmpty():
            return False
        rejected.write.mode("overwrite").parquet(f"{self.quarantine_root}/batch={tag}")
        return True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        judged = judge_for_reuse(in_small_parts(batch)).persist()
        try:
            tag = self.batch_tag(batch.sparkSession, batch_id)
            # One pass counts every kind and the rejects, so empty outputs are
            # skipped without probing each one.
            counts = judged.agg(
                *[F.count_if(F.col(f"is_{kind}")).alias(kind) for kind in self.kinds],
                F.count_if(F.col("verdict") != ROUTED).alias("_rejected"),
            ).first().asDict()
            erased = self._erased(batch)
            if erased is not None:
                counts |= {kind: self._records(judged, kind, erased).count() for kind in self.kinds if counts[kind]}
            writes = [
                (lambda kind=kind: self.land_kind(judged, kind, tag, known_nonempty=True, erased=erased))
                for kind in self.kinds
                if counts[kind] > 0
            ]
            if counts["_rejected"] > 0:
                writes.append(lambda: self.land_quarantine(judged, tag, known_nonempty=erased is None, erased=erased))
            # The writes read the same cached batch and are independent, so they
            # run as concurrent jobs; the batch commits only after all succeed.
            run_concurrently(writes, max_workers=len(self.kinds) + 1)
            self.landed.update({kind: counts[kind] for kind in self.kinds})
        finally:
            judged.unpersist()


def ingest_topic(
    spark: SparkSession,
    source: str,
    raw_root: str,
    quarantine_root: str,
    checkpoint: str,
    *,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    kafka_options: dict | None = None,
    lander: BatchLander | None = None,
) -> StreamingQuery:
    """Start the ingest. Without ``processing_time`` it drains what is available and stops."""
    messages = stream_topic(
        spark,
        source,
        kafka_options=kafka_options,
        max_files_per_trigger=max_files_per_trigger,
        file_pattern=file_pattern,
    )
    handler = lander or BatchLander(raw_root, quarantine_root, checkpoint)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(spark: SparkSession, source: str, raw_root: str, quarantine_root: str, checkpoint: str, **options) -> None:
    """Drain the backlog from the saved position (the earliest offsets on a first run), then return."""
    query = ingest_topic(spark, source, raw_root, quarantine_root, checkpoint, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """The quarantined messages, raw bytes unchanged, without those taken out since."""
    schema = "partition int, offset long, timestamp timestamp, value binary, reason string"
    try:
        rejected = spark.read.schema(schema).parquet(f"{quarantine_root.rstrip('/')}/batch=*")
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return spark.createDataFrame([], schema)
    try:
        gone = spark.read.schema("partition int, offset long").parquet(f"{quarantine_root.rstrip('/')}/{TAKEN_OUT}")
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return rejected
    return rejected.join(gone, ["partition", "offset"], "left_anti").select(*rejected.columns)


def take_out_of_quarantine(positions: DataFrame, quarantine_root: str) -> None:
    """Mark the messages at these positions as gone from the quarantine; its files stay as they are."""
    positions.select("partition", "offset").write.mode("append").parquet(f"{quarantine_root.rstrip('/')}/{TAKEN_OUT}")


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Everything in the raw zone, read back: one row per landed (kind, partition, offset)."""
    parts = [
        read_raw_csv(spark, raw_root, kind, spec).select(F.lit(kind).alias("kind"), "partition", "offset")
        for kind, spec in KINDS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
