"""Order-dependent operators: a per-subject points budget and consecutive ids.

Both need a running total over a total order. A plain window partitioned by
subject (or an unpartitioned one) would sort a whole subject, or the whole
table, in a single task, so a popular subject would stall the job. Instead the
rows are cut into buckets at quantiles of the full order, so buckets are alike in
size however ids are spread, repeated or missing. Each bucket is numbered or summed
on its own, and the small table of bucket totals is turned into offsets with a
window over bucket rows only. Results don't depend on the cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.sources.tables import distinct_records
from campus_analytics.workspace import saved

# Total order of activity records, after the subject.
ACTIVITY_ORDER = (
    "Codigo_Atividade",
    "Matricula_Aluno",
    "Periodo",
    "Curso",
    "Nome_Atividade",
    "Nota_Obtida",
    "Valor_Atividade",
)

# Into how many ranges an order is cut to see where budgets end.
RANGES = 1000


def _asc_nulls_first(cols) -> list[Column]:
    return [F.asc_nulls_first(c) for c in cols]


def _in_buckets(df: DataFrame, groups: list[str], order_by: list[str], buckets: int | None) -> DataFrame:
    """Cut ``df`` by its full order into ``_bucket`` 0, 1, ..., each in one task.

    The cuts come from a sample of the rows, so the result is saved: cutting again might cut elsewhere.
    """
    count = [buckets] if buckets else []
    cut = df.repartitionByRange(*count, *_asc_nulls_first([*groups, *order_by]))
    return saved(cut.withColumn("_bucket", F.spark_partition_id()))


def _bucket_offsets(df: DataFrame, groups: list[str], measure: Column) -> DataFrame:
    """Per (group, bucket): the sum of ``measure`` over all earlier buckets of the group."""
    totals = df.groupBy(*groups, "_bucket").agg(F.sum(measure).alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*groups, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))


def _join_with_nulls(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, so that rows without a group stay together."""
    renamed = other.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    # Without keys, ``other`` is a single row.
    return df.join(renamed, same or F.lit(True), how).drop(*[f"_other_{key}" for key in keys])


def running_total_below(
    df: DataFrame,
    groups: list[str],
    order_by: list[str],
    measure: str,
    budget: float,
    total_col: str = "Acumulado",
    buckets: int | None = None,
) -> DataFrame:
    """Per group, keep rows in ``order_by`` order while the running total of
    ``measure`` (including the row) stays strictly below ``budget``.

    The first row that reaches the budget is dropped, and so is every later
    row of its group, even one that would still fit. ``order_by`` must be a
    total order within a group (nulls first) and ``budget`` above 0.
    Adds ``total_col``, the running total including the row.
    """
    bucketed = _in_buckets(df, groups, order_by, buckets)
    value = F.col(measure).cast("double")
    # Nothing is kept of a bucket that starts after the budget was reached, so only the others are sorted.
    so_far = F.max("_offset").over(Window.partitionBy(*groups).orderBy("_bucket"))
    offsets = _bucket_offsets(bucketed, groups, value).withColumn("_most", so_far).where(F.col("_most") < budget).drop("_most")
    within = (
        Window.partitionBy(*groups, "_bucket")
        .orderBy(*_asc_nulls_first(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = _join_with_nulls(bucketed, offsets, [*groups, "_bucket"]).withColumn(
        total_col, F.col("_offset") + F.sum(value).over(within)
    )
    ranked = running.withColumn("_pos", F.struct(F.col("_bucket"), *[F.col(c) for c in order_by]))
    first_over = ranked.where(F.col(total_col) >= budget).groupBy(*groups).agg(F.min("_pos").alias("_stop"))
    kept = _join_with_nulls(ranked, first_over, groups, "left").where(
        F.col("_stop").isNull() | (F.col("_pos") < F.col("_stop"))
    )
    return kept.drop("_bucket", "_offset", "_pos", "_stop")


def _within_reach(df: DataFrame, group: str, first: str, measure: str, budget: float) -> DataFrame:
    """``df`` without rows that come too late in the order of ``first`` to stay within the budget of their group.

    The order is cut into ranges. As long as nothing is negative, the largest value of each range
    is a lower bound of what the range adds, however often its rows are repeated. Only these
    bounds are shuffled, so neither repeats nor late rows ever are. Groups with negative values stay whole.
    """
    low, high = df.agg(F.min(first).cast("double"), F.max(first).cast("double")).first()
    if low is None or low == high:
        return df
    # Nulls come first.
    at = F.coalesce(F.width_bucket(F.col(first).cast("double"), F.lit(low), F.lit(high), F.lit(RANGES)), F.lit(0))
    ranges = df.groupBy(group, at.alias("_range")).agg(
        F.max(F.col(measure).cast("double")).alias("_least"), F.min(measure).alias("_lowest")
    )
    so_far = Window.partitionBy(group).orderBy("_range")
    # Sums in another order may differ in their last digits.
    spent = F.sum("_least").over(so_far) >= budget * (1 + 1e-9)
    ends = ranges.withColumn("_spent", spent).groupBy(F.col(group).alias("_group")).agg(
        F.min(F.when(F.col("_spent"), F.col("_range"))).alias("_end"), F.min("_lowest").alias("_lowest")
    ).where("_end is not null and _lowest >= 0").drop("_lowest")
    reach = df.withColumn("_range", at).join(ends, F.col(group).eqNullSafe(F.col("_group")), "left")
    return reach.where("_end is null or _range <= _end").drop("_range", "_group", "_end")


def sequential_ids(
    df: DataFrame,
    order_by: list[str],
    start: int = 1,
    id_col: str = "Numero",
    groups: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in ``order_by`` order (nulls first),
    over the whole table or restarting in each group.

    ``order_by`` must be a total order (within a group); the numbering then does
    not depend on partitioning.
    """
    groups = list(groups or [])
    bucketed = _in_buckets(df, groups, order_by, buckets)
    offsets = _bucket_offsets(bucketed, groups, F.lit(1))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*_asc_nulls_first(order_by))
    numbered = _join_with_nulls(bucketed, offsets, [*groups, "_bucket"]).withColumn(
        id_col, (F.lit(start - 1) + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def cap_activity_points(activities: DataFrame, budget: float = 100.0, buckets: int | None = None) -> DataFrame:
    """Per subject, keep activities while the running points total stays below the budget,
    taking activities in id order (then the other columns) across all students.

    Records delivered several times count once.
    """
    rows = activities.where(F.col("Valor_Atividade").isNotNull())
    rows = distinct_records(_within_reach(rows, "Codigo_Disciplina", ACTIVITY_ORDER[0], "Valor_Atividade", budget))
    kept = running_total_below(
        rows, ["Codigo_Disciplina"], list(ACTIVITY_ORDER), "Valor_Atividade", budget,
        buckets=buckets,
    )
    return kept.select("Codigo_Disciplina", "Codigo_Atividade", "Matricula_Aluno", "Valor_Atividade", "Acumulado")


def assign_activity_ids(activities: DataFrame, start: int = 1, buckets: int | None = None) -> DataFrame:
    """Number distinct activity records start, start+1, ... in a fixed total order."""
    numbered = sequential_ids(
        activities, [*ACTIVITY_ORDER, "Codigo_Disciplina"], start, buckets=buckets
    )
    return numbered.select("Numero", "Codigo_Atividade", "Matricula_Aluno", "Codigo_Disciplina")


# Reference SQL (DuckDB dialect): the same results with plain windows over the
# whole order, for checking on small inputs.
_ACTIVITY_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in ACTIVITY_ORDER)

CAP_ACTIVITY_POINTS_SQL = f"""
WITH a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities WHERE Valor_Atividade IS NOT NULL),
     r AS (SELECT *, sum(Valor_Atividade::DOUBLE) OVER w AS Acumulado FROM a
           WINDOW w AS (PARTITION BY Codigo_Disciplina ORDER BY {_ACTIVITY_ORDER_SQL}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     f AS (SELECT *, max(CASE WHEN Acumulado >= 100 THEN 1 ELSE 0 END) OVER w AS stopped FROM r
           WINDOW w AS (PARTITION BY Codigo_Disciplina ORDER BY {_ACTIVITY_ORDER_SQL}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT Codigo_Disciplina, Codigo_Atividade, Matricula_Aluno, Valor_Atividade, Acumulado
FROM f WHERE stopped = 0
"""

ASSIGN_ACTIVITY_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ACTIVITY_ORDER_SQL}, Codigo_Disciplina ASC NULLS FIRST)::BIGINT AS Numero,
       Codigo_Atividade, Matricula_Aluno, Codigo_Disciplina
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities)
"""
