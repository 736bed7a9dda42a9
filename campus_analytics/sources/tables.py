"""Loading the typed tables and applying the record identity used by every report.

Landed tables carry ``landed_at``, the time of the landing batch. Two rows
equal in every other column are the same record delivered twice, so reports
drop ``landed_at`` and keep one row per distinct record (null equals null).
Rows that share an id but differ anywhere are different records and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_AT = "landed_at"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per distinct record, ignoring the landing time."""
    if LANDED_AT in df.columns:
        df = df.drop(LANDED_AT)
    return df.distinct()


def curated(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, name))
