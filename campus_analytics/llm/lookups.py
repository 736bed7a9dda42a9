"""Joining rows with a table of their keys when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_KEYS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, id_column: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key and in ``size`` the number of ``rows`` with it.

    A key with more than one in ``FREQUENT_KEYS`` rows is dealt out over several tasks; there
    are fewer than ``FREQUENT_KEYS`` of those, so they can be broadcast. Rows without a key get nulls.
    """
    total = table.agg(F.sum("size")).first()[0] or 1
    table = table.withColumn("parts", F.ceil(F.col("size") * FREQUENT_KEYS / total)).drop("size")
    frequent = table.where("parts > 1").select(key, "parts")
    parts = F.when(F.col(key).isNull(), FREQUENT_KEYS).otherwise(F.coalesce("parts", F.lit(1)))
    return (
        rows.join(F.broadcast(frequent), key, "left")
        .withColumn("part", F.pmod(F.xxhash64(id_column), parts)).drop("parts")
        .join(table.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"),
              [key, "part"], "left")
        .drop("part")
    )
