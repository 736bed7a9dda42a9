"""The scheduled cycle on one lasting data lake: ingest, curated refresh, reports.

A lake is a folder with ``raw`` batches, ``quarantine``, the ``checkpoint`` that
holds the read position, ``curated`` snapshots, the list of ``erased`` students and one
folder of ``reports`` per cycle. Every cycle lands only what arrived since the last one and adds it to the curated
tables, which always equal what everything ever landed gives. Beside each table the
zone keeps the list of raw files it was made from, so a cycle that dies is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.concurrency import run_concurrently
from campus_analytics.operators import normalize
from campus_analytics.plans.curate import run_all_reports
from campus_analytics.schemas import COURSE_LIST_HEADERS, COURSE_SHEET, KINDS, TABLE_OF_KIND
from campus_analytics.sources.curated_zone import current_folders, read_curated, write_curated
from campus_analytics.sources.raw_zone import land_raw_csv, raw_files, read_raw_csv
from campus_analytics.streaming.ingest import BatchLander, ingest_available
from campus_analytics.workspace import saved

COURSE_LISTS = "course"
# What every curated table is made from.
KIND_OF_TABLE = {"courses": COURSE_LISTS} | {table: kind for kind, table in TABLE_OF_KIND.items()}
MOST_FOLDERS = 16


def land_course_list(courses: DataFrame, raw_root: str) -> int:
    """Land a course list as a new raw batch under the spreadsheet's own headers; returns its number of rows."""
    headers = {name: header for header, name in COURSE_LIST_HEADERS.items()}
    rows = courses.select(*[F.col(f.wire).alias(headers.get(f.wire, f.wire)) for f in COURSE_SHEET])
    land_raw_csv(rows, raw_root, COURSE_LISTS, uuid.uuid4().hex[:12])
    return rows.count()


def landed_records(spark: SparkSession, raw_root: str, kind: str, files: DataFrame | None = None) -> DataFrame:
    """Typed, distinct records of a kind, or of the course lists, from every batch ever landed or from some ``raw_files``.

    Columns are matched by header, whatever their order; a kind that never landed has no rows.
    """
    spec = COURSE_SHEET if kind == COURSE_LISTS else KINDS[kind]
    headers = COURSE_LIST_HEADERS if kind == COURSE_LISTS else {}
    return normalize.normalize(read_raw_csv(spark, raw_root, kind, spec, headers, files), spec, source="wire")


def rebuild_curated(spark: SparkSession, raw_root: str, curated_root: str, kind: str) -> DataFrame:
    """Replace the curated table of one kind with what its raw batches hold, and return it."""
    table = TABLE_OF_KIND[kind]
    write_curated({table: landed_records(spark, raw_root, kind)}, curated_root)
    return read_curated(spark, curated_root, table)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Whether rows are equal in all columns, null equal to null."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in left.columns])


def refresh_curated(spark: SparkSession, raw_root: str, curated_root: str, kinds: dict[str, str] = KIND_OF_TABLE) -> None:
    """Bring curated tables up to date with the raw zone, all at once; ``kinds`` names the kind of each.

    Only raw files not seen before are parsed, and of their records those not yet in the table
    are added to it. Tables are written anew when files they were made from are gone, and their
    folders joined into one when there are ``MOST_FOLDERS``.
    """
    current = current_folders(spark, curated_root)

    def changes(table: str, kind: str) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
        """What to write for a table, and which of its folders stay."""
        list_table, folders = f"{table}_files", current.get(table, [])
        files = saved(raw_files(spark, raw_root, kind))
        known = read_curated(spark, curated_root, list_table) if list_table in current else None
        if known is None or not known.join(files, "file", "left_anti").isEmpty():
            return {table: landed_records(spark, raw_root, kind, files), list_table: files}, {}
        new_files = files.join(known, "file", "left_anti")
        if new_files.isEmpty():
            return {}, {}
        snapshot, records = read_curated(spark, curated_root, table), saved(landed_records(spark, raw_root, kind, new_files))
        # The few rows that are in both are found first, so that the snapshot is not shuffled for a small delivery.
        both = snapshot.join(records, _same_row(snapshot, records), "left_semi")
        added = records.join(both, _same_row(records, both), "left_anti")
        if len(folders) < MOST_FOLDERS:
            return {table: added, list_table: new_files}, {table: folders, list_table: current[list_table]}
        return {table: snapshot.union(added), list_table: known.union(new_files)}, {}

    written, kept = {}, {}
    for new, old in run_concurrently([lambda t=table, k=kind: changes(t, k) for table, kind in kinds.items()]):
        written |= new
        kept |= old
    if written:
        write_curated(written, curated_root, kept)


def run_cycle(
    spark: SparkSession, source: str, lake: str, as_of: dt.date, course_list: DataFrame | None = None, **ingest_options
) -> DataFrame:
    """Land new messages of ``source`` (and a new course list), refresh all curated tables, export the reports.

    Returns per curated table the raw rows ``landed`` by this cycle and the ``rows`` of its new snapshot.
    """
    lake = lake.rstrip("/")
    raw, curated_root = f"{lake}/raw", f"{lake}/curated"
    lander = BatchLander(raw, f"{lake}/quarantine", f"{lake}/checkpoint", erased_root=f"{lake}/erased")
    n_courses = land_course_list(course_list, raw) if course_list is not None else 0
    ingest_available(
        spark, source, raw, lander.quarantine_root, lander.checkpoint, lander=lander, **ingest_options
    )
    refresh_curated(spark, raw, curated_root)
    tables = {table: read_curated(spark, curated_root, table) for table in KIND_OF_TABLE}
    cycle = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    run_all_reports(
        spark, tables["students"], tables["enrolments"], tables["activities"], f"{lake}/reports/{cycle}", as_of
    )
    landed = {**lander.landed, COURSE_LISTS: n_courses}
    return spark.createDataFrame(
        [(table, landed.get(kind, 0), tables[table].count()) for table, kind in KIND_OF_TABLE.items()],
        "table string, landed long, rows long",
    )
