"""Web archives: writing pages as WARC records, reading them back, and indexing the captures.

Every record is a gzip member of its own, so that one can be read by its offset
and length without the rest of its archive. An archive ends in an empty member,
which Spark's text writer puts there as its line end. Of captures with equal
payloads one is stored in full and the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.lookups import look_up
from campus_analytics.llm.url_filter import host_of, path_of
from campus_analytics.llm.words import use_small_batches
from campus_analytics.workspace import saved

SMALLEST_SHARED_PAYLOAD = 100
# Compressed size at which an archive is closed.
ARCHIVE_BYTES = 32 << 20
CAPTURES_PER_RANGE = 50_000
_BLANK = "\r\n\r\n"
_NO_DATA = gzip.compress(b"", mtime=0)
_HTTP = "application/http; msgtype=response"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACE = "archive string, offset long, length long"
_CAPTURE = (
    "url string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, "
    f"payload_digest string, {_PLACE}"
)


def url_key(url: Column) -> Column:
    """Host labels from the top down, then the path, as in org,example)/en/1, so that sites sort together."""
    labels = F.reverse(F.split(host_of(url), r"\."))
    return F.concat(F.array_join(labels, ","), F.lit(")"), path_of(url))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _revisits(pages: DataFrame, payload: Column) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload an earlier page has."""
    digested = pages.where(F.octet_length(payload) >= SMALLEST_SHARED_PAYLOAD).select(
        "page_id", F.sha2(payload, 256).alias("digest")
    )
    shared = digested.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("size")).where("size > 1")
    return look_up(digested, saved(shared), "digest", "page_id").where("page_id != refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, captured_at: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    A null html is an empty payload, a null url an empty address; repeated rows
    get a record each. Of equal payloads of at least ``SMALLEST_SHARED_PAYLOAD``
    bytes the one with the smallest page_id is stored.
    """
    use_small_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")).join(
        _revisits(pages, payload), ["page_id", "digest"], "left"
    )
    is_revisit = F.col("refers_to").isNotNull()
    # A revisit holds the server's headers only.
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(_BLANK), F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    # A line break in a URL would end its header.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(is_revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit(f"Content-Type: {_HTTP}"),
        F.concat(F.lit("Content-Length: "), F.octet_length("answer").cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_BLANK), F.col("answer"), F.lit(_BLANK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for data in batch.column(0):
                members.append(gzip.compress(data.as_py(), mtime=0))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])

    archives = known.withColumn("answer", answer).select(record.cast("binary").alias("record")).mapInArrow(pack, "archive binary")
    # Latin-1 writes every character of the line end as the byte of its number.
    (
        archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1").option("lineSep", _NO_DATA.decode("latin-1")).text(folder)
    )


def members_of(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and data of every gzip member of an archive, one at a time."""
    at = 0
    while at < len(archive):
        member, data, end = zlib.decompressobj(wbits=31), [], at
        while not member.eof:
            piece = archive[end:end + (1 << 16)]
            if not piece:
                raise ValueError(f"archive ends within the record at {at}")
            data.append(member.decompress(piece))
            end += len(piece)
        end -= len(member.unused_data)
        yield at, end - at, b"".join(data)
        at = end


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in uncompressed ``data``; what a web server sent loses its HTTP headers."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
        start = split + 4
        end = start + int(headers["Content-Length"])
        block = data[start:end]
        yield headers, block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type") == _HTTP else block
        at = end + 4


def _page(record_id: str | None) -> int | None:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">")) if record_id else None


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(
        F.col("path").alias("archive"), "content"
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` hold: one row per record, with the place where it stands.

    Size and digest of a response are those of the payload read; a revisit has
    the digest of its header and takes its size from the response it refers to.
    """
    text, number = pa.string(), pa.int64()
    schema = pa.schema([
        ("url", text), ("captured_at", text), ("page_id", number), ("record_type", text), ("refers_to", number),
        ("payload_bytes", number), ("payload_digest", text), ("archive", text), ("offset", number), ("length", number),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows = []
                for offset, length, data in members_of(content.as_py()):
                    for headers, payload in parse_records(data):
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append({
                            "url": headers["WARC-Target-URI"], "captured_at": headers["WARC-Date"],
                            "page_id": _page(headers.get("WARC-Record-ID")), "record_type": headers["WARC-Type"],
                            "refers_to": _page(headers.get("WARC-Refers-To")),
                            "payload_bytes": None if revisit else len(payload),
                            "payload_digest": digest if revisit else hashlib.sha256(payload).hexdigest(),
                            "archive": path.as_py(), "offset": offset, "length": length,
                        })
                yield pa.RecordBatch.from_pylist(rows, schema)

    captures = saved(_files(spark, folder).mapInArrow(read, _CAPTURE))
    responses, revisits = (captures.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    # A page recorded twice has two responses, of which those with the revisit's digest are equal.
    key = F.concat_ws(" ", F.coalesce("refers_to", "page_id").cast("string"), "payload_digest")
    referred = revisits.groupBy(key.alias("response")).agg(F.count("*").alias("size"))
    sizes = responses.groupBy(key.alias("response")).agg(F.max("payload_bytes").alias("stored_bytes"))
    sized = look_up(revisits.withColumn("response", key), saved(referred.join(sizes, "response")), "response", "page_id")
    return responses.unionByName(sized.withColumn("payload_bytes", F.col("stored_bytes")).drop("response", "stored_bytes"))


def read_payloads(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """``page_id`` and ``payload`` of chosen captures of the archives in ``folder``, found by their places.

    A revisit has an empty payload; choose the response it refers to.
    """
    places = captures.groupBy("archive").agg(F.collect_list(F.struct("page_id", "offset", "length")).alias("places"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, chosen in zip(*batch.columns):
                data = memoryview(content.as_buffer())
                for place in chosen.as_py():
                    member = gzip.decompress(data[place["offset"]:place["offset"] + place["length"]])
                    _, payload = next(parse_records(member))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([place["page_id"]], pa.int64()), pa.array([payload], pa.binary())], ["page_id", "payload"]
                    )

    found = _files(spark, folder).join(places, "archive").select("content", "places")
    return found.mapInArrow(fetch, "page_id long, payload binary")


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs of captures by their ``order`` with a loser tree.

    Each inner node keeps the run that lost there, so the next capture costs one
    comparison per level.
    """
    size = 1 << max(1, math.ceil(math.log2(max(len(runs), 2))))
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads] + [None] * (size - len(runs))

    def beats(a: int, b: int) -> bool:
        return current[b] is None or (current[a] is not None and current[a]["order"] <= current[b]["order"])

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in reversed(range(1, size)):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while current[best] is not None:
        yield current[best]
        current[best] = next(heads[best], None)
        node = (best + size) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """``captures`` in the order of URL key, time and page, given by ``range`` and ``place``.

    Spark deals the captures out by ranges of the whole order, so a URL captured very
    often is divided too. In each range the captures of one archive form a sorted run, and
    the runs are merged.
    """
    order = F.concat_ws(" ", url_key(F.col("url")), "captured_at", F.lpad(F.col("page_id").cast("string"), 20, "0"))
    fields = [column.split()[0] for column in _CAPTURE.split(", ")]
    captures = saved(captures.select(order.alias("order"), *fields))
    n_ranges = captures.count() // CAPTURES_PER_RANGE + 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        runs: dict[str, list[dict]] = {}
        for row, (archive, key) in enumerate(zip(table["archive"].to_pylist(), table["order"].to_pylist())):
            runs.setdefault(archive, []).append({"order": key, "row": row})
        merged = table.take([capture["row"] for capture in merge_runs(list(runs.values()))]).select(fields)
        number = np.full(len(merged), TaskContext.get().partitionId(), np.int32)
        merged = merged.add_column(0, "range", pa.array(number)).add_column(1, "place", pa.array(np.arange(len(merged))))
        yield from merged.combine_chunks().to_batches()

    ranges = captures.repartitionByRange(n_ranges, "order", "archive", "offset").sortWithinPartitions("archive", "order")
    return ranges.mapInArrow(merge, f"range int, place long, {_CAPTURE}")
