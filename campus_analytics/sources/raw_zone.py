"""The raw zone: headed CSV batches, one folder per record kind.

Values keep commas, quotes, accents, line breaks and surrounding spaces. Blank
text is written quoted and a missing value as nothing; reading with a null
marker that never occurs as a value keeps the two apart.

Each landed batch goes to its own folder named by the ingest query's id and
the batch id, written with overwrite. A replayed batch therefore replaces what
an interrupted attempt left behind instead of adding to it.

Inside it, a sub-folder names the header layout, the same name for the same columns in
the same order. One header line is therefore read per layout, however many batches
there are. Only files that others put there are searched for their headers.
"""

from __future__ import annotations

import csv
import hashlib
import io
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campus_analytics.schemas import PROVENANCE, Field, raw_csv_schema

# Write options that keep every value as it was: quotes doubled inside quoted
# fields, no trimming, empty text quoted so it reads back as empty, not null.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "nullValue": "\u0000missing\u0000",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
}

LAYOUT = "layout"
REPLACED = "replaced"


def kind_folder(raw_root: str, kind: str) -> str:
    return f"{raw_root.rstrip('/')}/{kind}"


def batch_folder(raw_root: str, kind: str, batch_tag: str) -> str:
    return f"{kind_folder(raw_root, kind)}/batch={batch_tag}"


def land_raw_csv(rows: DataFrame, raw_root: str, kind: str, batch_tag: str, check_empty: bool = True) -> bool:
    """Write one batch of a kind as headed CSV; writes nothing for an empty batch.

    Callers that already know the batch has rows pass ``check_empty=False``.
    """
    if check_empty and rows.isEmpty():
        return False
    layout = hashlib.sha256("\n".join(rows.columns).encode()).hexdigest()[:16]
    writer = rows.withColumn(LAYOUT, F.lit(layout)).write.mode("overwrite").partitionBy(LAYOUT)
    # The whole batch is replaced, whatever its earlier layout and the session's overwrite mode.
    writer.options(**CSV_WRITE, partitionOverwriteMode="static").csv(batch_folder(raw_root, kind, batch_tag))
    return True


def raw_files(spark: SparkSession, raw_root: str, kind: str) -> DataFrame:
    """``file`` and ``length`` of everything landed for a kind and not replaced since, listed without reading it."""
    schema = "file string, length long"
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(kind_folder(raw_root, kind))
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return spark.createDataFrame([], schema)
    files = listed.select(F.col("path").alias("file"), "length")
    try:
        replaced = spark.read.schema("file string").parquet(f"{raw_root.rstrip('/')}/{REPLACED}/{kind}")
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return files
    return files.join(replaced, "file", "left_anti")


def replace_files(files: DataFrame, rows: DataFrame, raw_root: str, kind: str, check_empty: bool = True) -> None:
    """Let ``rows`` stand for what some landed ``files`` of a kind hold.

    The files stay where they are, but no reader takes them up any more; ``replaced`` in the raw
    zone names them for whoever clears the store. Running this again after a stop changes nothing.
    Callers that already know that there are rows pass ``check_empty=False``.
    """
    # The same files give the same batch, which an interrupted attempt may have written.
    name = files.agg(F.hex(F.sum(F.xxhash64("file").bitwiseAND(2**32 - 1)))).first()[0]
    land_raw_csv(rows, raw_root, kind, f"{REPLACED}-{name}", check_empty)
    files.select("file").write.mode("append").parquet(f"{raw_root.rstrip('/')}/{REPLACED}/{kind}")


def _searched_headers(spark: SparkSession, files: list[str], names: list[str]) -> dict[str, str]:
    """Header line of each file: of its lines the one with the most known names; a file without one has none."""
    cells = F.transform(F.split("value", ","), lambda cell: F.btrim(cell, F.lit('"')))
    known = F.size(F.array_intersect(cells, F.array(*[F.lit(n) for n in names])))
    lines = spark.read.text(files).select("value", F.col("_metadata.file_path").alias("file"), known.alias("known"))
    headers = lines.where("known >= 2").groupBy("file").agg(F.max_by("value", "known").alias("header"))
    return {unquote(row["file"]): row["header"] for row in headers.collect()}


def _by_header(spark: SparkSession, files: DataFrame, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files under the columns of their header. The driver holds their names, as it must to read them."""
    layouts: dict[str, list[str]] = {}
    in_layout = F.regexp_extract("file", rf"/{LAYOUT}=([0-9a-f]+)/[^/]*$", 1).alias(LAYOUT)
    for row in files.where("length > 0").select(in_layout, "file").orderBy("file").collect():
        layouts.setdefault(row[LAYOUT], []).append(row["file"])
    foreign = layouts.pop("", [])
    by_header: dict[tuple[str, ...], list[str]] = {}
    for members in layouts.values():
        by_header.setdefault(tuple(spark.read.options(**CSV_READ).csv(members[0]).columns), []).extend(members)
    for file, header in (_searched_headers(spark, foreign, names) if foreign else {}).items():
        by_header.setdefault(tuple(next(csv.reader(io.StringIO(header)))), []).append(file)
    return by_header


def read_raw_csv(
    spark: SparkSession,
    raw_root: str,
    kind: str,
    spec: tuple[Field, ...],
    other_headers: dict[str, str] | None = None,
    files: DataFrame | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Every landed batch of a kind, or those of its ``raw_files`` given, as text under wire names, plus provenance.

    Files are aligned by header name, not by position: columns may come in any
    order, missing ones are null and unknown ones are ignored, however many
    there are. Files with the same header are scanned together, so no row is
    shuffled. A file without a header of known names holds no records.
    ``other_headers`` maps further headers to the wire names they stand for, and
    ``file_column`` gets the file of each row.
    """
    names = [f.wire for f in spec] + list(PROVENANCE)
    other_headers = other_headers or {}
    batches = []
    files = raw_files(spark, raw_root, kind) if files is None else files
    for header, members in sorted(_by_header(spark, files, [*names, *other_headers]).items()):
        columns = [other_headers.get(c, c) for c in header]
        cells = StructType([StructField(f"_c{i}", StringType()) for i in range(len(columns))])
        batch = spark.read.schema(cells).options(**CSV_READ, enforceSchema="true").csv(members)
        named = [F.col(f"_c{columns.index(n)}").alias(n) for n in names if n in columns]
        # Escaped in the metadata, plain in the list of files.
        file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        batches.append(batch.select(*named, *([file.alias(file_column)] if file_column else [])))
    schema = raw_csv_schema(spec)
    landed = union_batches(spark.createDataFrame([], schema.add(file_column, "string") if file_column else schema), *batches)
    return landed.withColumns({"partition": F.col("partition").cast("int"), "offset": F.col("offset").cast("bigint")})


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union of batches aligned by column name; columns missing from a batch are null."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def is_missing_folder(error: AnalysisException) -> bool:
    """Whether reading failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
