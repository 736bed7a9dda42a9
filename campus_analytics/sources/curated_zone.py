"""The curated zone: Parquet snapshots, of which readers see the latest complete one.

A snapshot is one folder, or several if later refreshes only added rows. New folders are
written beside the earlier ones and then made current by one small file, for all
tables of a refresh at once. A reader therefore never finds a
table missing, half written or older than the tables refreshed with it, and a
refresh that dies leaves the earlier snapshots current. Earlier snapshots stay,
so that running queries can finish on them. One refresh of a zone runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.concurrency import run_concurrently
from campus_analytics.sources.raw_zone import is_missing_folder

_CURRENT_SCHEMA = "version long, table string, folder string"


def _versions(spark: SparkSession, curated_root: str) -> DataFrame:
    """Every table of every refresh so far, with the folder under the root that holds it."""
    try:
        return spark.read.schema(_CURRENT_SCHEMA).parquet(f"{curated_root.rstrip('/')}/versions")
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return spark.createDataFrame([], _CURRENT_SCHEMA)


def write_curated(tables: dict[str, DataFrame], curated_root: str, kept: dict[str, list[str]] | None = None) -> None:
    """Replace curated tables with new snapshots, written in parallel.

    ``kept`` names, per table, the ``current_folders`` that stay part of it; the rows given are then only those to add.
    """
    root, folder = curated_root.rstrip("/"), f"snapshot-{uuid.uuid4().hex[:12]}"
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        [lambda table=table, df=df: df.write.parquet(f"{root}/{folder}/{table}") for table, df in tables.items()]
    )
    version = (_versions(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    current = [(version, table, part) for table in tables for part in [*(kept or {}).get(table, []), folder]]
    spark.createDataFrame(current, _CURRENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")


def current_folders(spark: SparkSession, curated_root: str) -> dict[str, list[str]]:
    """The folders that make up the current snapshot of every curated table."""
    versions = _versions(spark, curated_root)
    latest = versions.groupBy("table").agg(F.max("version").alias("version"))
    current: dict[str, list[str]] = {}
    for row in versions.join(latest, ["table", "version"]).collect():
        current.setdefault(row["table"], []).append(row["folder"])
    return current


def read_curated(spark: SparkSession, curated_root: str, table: str) -> DataFrame:
    """The current snapshot of a curated table."""
    current = current_folders(spark, curated_root).get(table)
    if current is None:
        raise LookupError(f"No curated table {table} under {curated_root}")
    return spark.read.parquet(*[f"{curated_root.rstrip('/')}/{folder}/{table}" for folder in current])


def register_tables(spark: SparkSession, curated_root: str, tables: list[str]) -> dict[str, DataFrame]:
    """Register the current snapshot of each curated table as a temporary view of the same name."""
    frames = {table: read_curated(spark, curated_root, table) for table in tables}
    for table, df in frames.items():
        df.createOrReplaceTempView(table)
    return frames


def export_report(df: DataFrame, path: str) -> None:
    """Save a small, ordered report as one headed CSV file in its row order, in a new folder."""
    position = "_position"
    (
        df.withColumn(position, F.monotonically_increasing_id())
        .coalesce(1)
        # Merged partitions may arrive in any order.
        .sortWithinPartitions(position)
        .drop(position)
        .write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
