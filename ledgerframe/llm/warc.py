"""Deduplicated web archives: equal payloads are stored once.

Only headers (id, digest, size) are shuffled by payload digest.  The record
with the largest id of each payload keeps it as a ``response``; the others
become ``revisit`` records that refer to it.  Archives are written by Spark's
text writer, whose line separator is the blank line that ends a WARC record,
so they can live in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.skew import join_counted

#: Payload bytes of an archive file with records of mean size, so that one file
#: fits in a task's memory.
ARCHIVE_BYTES = 16_000_000
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every 5 hex digits are 4 base32 digits."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(id, digest, bytes, refers_to) from (id, digest, bytes): ``refers_to``
    is the largest id with the same digest, or null for that record itself and
    for payloads under ``min_bytes``.  Rows that repeat the largest id are
    responses too; null ids refer to a payload's largest id, if it has one."""
    same = headers.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
    met = join_counted(headers, same, "digest", "copies")
    return met.select("id", "digest", "bytes", F.when(
        (F.col("bytes") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def _record(date: str) -> Column:
    """One WARC record without the blank line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END + _END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]+", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}{_END}WARC-Refers-To: "), name(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` as gzip-compressed archives in
    ``path``, a new folder.  A null payload is empty, a null URL an empty one;
    control characters and blanks in URLs are escaped.  Other columns are not
    archived.  ``date`` is the capture time given to all records."""
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn(
        "bytes", F.octet_length("payload").cast("long"))
    headers = rows.select("id", "digest", "bytes")
    size = headers.agg(F.avg("bytes")).first()[0] or 1
    revisits = resolve_revisits(headers, min_bytes).where("refers_to IS NOT NULL").select(
        F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), "refers_to").distinct()
    met = rows.join(revisits, F.col("id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")
    (met.select(F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "id", "url", "digest", "bytes",
                "refers_to").select(_record(date).alias("value"))
     .write.option("lineSep", _END + _END).option("compression", "gzip")
     .option("maxRecordsPerFile", int(ARCHIVE_BYTES / max(size, 1)) + 1).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record; blocks end by their stated length, so
    a payload may hold anything, record markers included."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode().split(_END)[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        begin = head + 4
        at = begin + int(headers["Content-Length"])
        yield headers, data[begin:at]
        at += 4


_READ = ("id long, record_type string, refers_to long, url string, digest string, payload_bytes long, payload string")
_READ_TYPE = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: id, record_type,
    refers_to, url, digest, payload_bytes (of the full payload, revisits
    included) and payload (null for revisits)."""
    def number(headers: dict[str, str], name: str) -> int | None:
        found = re.search(r"-?\d+", headers.get(name, ""))
        return int(found[0]) if found else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                rows = []
                for headers, block in parse_archive(gzip.decompress(content.as_py())):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    kind = headers["WARC-Type"]
                    rows.append({
                        "id": number(headers, "WARC-Record-ID"), "record_type": kind,
                        "refers_to": number(headers, "WARC-Refers-To"), "url": headers["WARC-Target-URI"],
                        "digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
                        "payload": None if kind == "revisit" else payload.decode()})
                yield pa.RecordBatch.from_pylist(rows, schema=_READ_TYPE)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, _READ)
