"""Erasing students from a data lake on request, and keeping them out of it.

The lake keeps a list of digests of the erased ids. Ingest passes over whatever belongs to
them, so that neither a new delivery nor the whole topic read again brings anyone back.
Every zone is then rewritten without them where it holds them: raw files are replaced,
curated tables get a new snapshot, and messages leave the quarantine.

No file is deleted here. Superseded ones are out of every reader's sight, and named in the
zones for whoever clears the store: the ``replaced`` files of the raw zone, earlier
``versions`` of the curated tables, and the ``taken_out`` positions of the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.concurrency import run_concurrently
from campus_analytics.operators.joins import broadcast_if_small
from campus_analytics.schemas import KINDS, TABLE_OF_KIND
from campus_analytics.sources.curated_zone import current_folders, read_curated, write_curated
from campus_analytics.sources.raw_zone import raw_files, read_raw_csv, replace_files
from campus_analytics.streaming.erased import STUDENT_ID, erased_students, id_digest, mentions, raw_digest
from campus_analytics.streaming.ingest import read_quarantine, take_out_of_quarantine
from campus_analytics.workspace import saved


def _erase_raw(spark: SparkSession, raw_root: str, kind: str, requested: DataFrame) -> tuple[int, int]:
    """Replace the files that hold requested students; returns the rows removed and kept."""
    landed, is_requested = raw_files(spark, raw_root, kind), raw_digest(kind) == F.col("digest")
    rows = read_raw_csv(spark, raw_root, kind, KINDS[kind], files=landed, file_column="_file").join(requested, is_requested, "left")
    files = saved(rows.groupBy(F.col("_file").alias("file")).agg(F.count("digest").alias("removed"), F.count("*").alias("n")))
    removed, total, touched = files.agg(F.sum("removed"), F.sum("n"), F.sum(F.when(F.col("removed") > 0, F.col("n")))).first()
    if removed:
        # Only files that hold someone are read again.
        files = saved(landed.join(files.where("removed > 0"), "file", "left_semi"))
        kept = read_raw_csv(spark, raw_root, kind, KINDS[kind], files=files).join(requested, is_requested, "left_anti")
        replace_files(files, kept, raw_root, kind, check_empty=touched == removed)
    return removed or 0, (total or 0) - (removed or 0)


def _erase_curated(spark: SparkSession, raw_root: str, curated_root: str, requested: DataFrame) -> dict[str, tuple[int, int]]:
    """Make snapshots without requested students current, all at once; returns the rows removed and kept per kind."""
    current, tables, counts = current_folders(spark, curated_root), {}, {}
    for kind, column in STUDENT_ID.items():
        table = TABLE_OF_KIND[kind]
        if table not in current:
            counts[kind] = (0, 0)
            continue
        rows, is_requested = read_curated(spark, curated_root, table), id_digest(F.col(column)) == F.col("digest")
        kept = rows.join(requested, is_requested, "left_anti")
        # Counted per student first, from that column alone, so that few rows meet the requests.
        per_student = rows.groupBy(column).agg(F.count("*").alias("n")).join(requested, is_requested, "left")
        removed, total = per_student.agg(F.sum(F.when(F.col("digest").isNotNull(), F.col("n"))), F.sum("n")).first()
        counts[kind] = (removed or 0, (total or 0) - (removed or 0))
        if f"{table}_files" in current:
            # The table now equals what the replaced files give.
            tables |= {table: kept, f"{table}_files": raw_files(spark, raw_root, kind)}
        elif counts[kind][0]:
            tables[table] = kept
    if any(removed for removed, _ in counts.values()):
        write_curated(tables, curated_root)
    return counts


def erase_students(
    spark: SparkSession, requests: DataFrame, raw_root: str, quarantine_root: str, curated_root: str, erased_root: str
) -> DataFrame:
    """Erase the students whose ids are in ``Matricula`` of ``requests``, and list them under ``erased_root``.

    Returns the rows ``removed`` and ``kept`` per ``zone`` and ``kind``. Run again, also after
    a stop, it removes only what is still there.
    """
    ids = requests.where("Matricula IS NOT NULL").select(id_digest(F.col("Matricula")).alias("digest")).distinct()
    requested = saved(ids)
    # First, so that an ingest at the same time lands nothing more of them.
    requested.join(erased_students(spark, erased_root), "digest", "left_anti").write.mode("append").parquet(erased_root)
    # Few people ask to be erased: the zones' rows then stay where they are.
    requested = broadcast_if_small(requested)

    in_raw = run_concurrently([lambda k=kind: _erase_raw(spark, raw_root, k, requested) for kind in STUDENT_ID])
    counts = [("raw", kind, *n) for kind, n in zip(STUDENT_ID, in_raw)]
    counts += [("curated", kind, *n) for kind, n in _erase_curated(spark, raw_root, curated_root, requested).items()]
    messages = read_quarantine(spark, quarantine_root)
    positions = saved(mentions(messages, requested))
    total, removed = messages.count(), positions.count()
    if removed:
        take_out_of_quarantine(positions, quarantine_root)
    counts.append(("quarantine", "message", removed, total - removed))
    return spark.createDataFrame(counts, "zone string, kind string, removed long, kept long")
