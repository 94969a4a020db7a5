"""Evidence files in storage: where a file lies says what it belongs to.

A file's path below its folder is ``<share>/<transaction>/<id>/t<type>/n<name>``, with
``none`` for a file without a transaction.  Type and name are URL-encoded, so they
may hold any characters; what is longer than a folder name may be goes on in
the next folder.  Files are dealt out to at most ``SHARES`` folders by their id, so
that tasks can each list some of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARES = 4096
#: Content that a task hands on at a time, unless a single file has more.
BATCH_BYTES = 8 << 20
_PATH = r"/(none|-?\d+)/(-?\d+)/t([^/]*(?:/t[^/]*)*)/n(.*)$"
_HIDDEN = re.compile(r"/[._]")


def _folders(text: Column, mark: str) -> Column:
    return F.concat(F.lit(mark), F.regexp_replace(F.url_encode(text), "(.{200})(?=.)", f"$1/{mark}"))


def evidence_path(transaction_id: Column, file_id: Column, file_type: Column, file_name: Column) -> Column:
    """Path of an evidence file below its folder."""
    share = F.concat(F.lit("s"), F.pmod(F.xxhash64(file_id), F.lit(SHARES)).cast("string"))
    return F.concat_ws("/", share, F.coalesce(transaction_id.cast("string"), F.lit("none")), file_id.cast("string"),
                       _folders(file_type, "t"), _folders(file_name, "n"))


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and its path there."""
    uri = re.sub("^s3[an]:", "s3:", folder.removeprefix("file:"))
    disk, path = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
    return disk, disk.normalize_path(path).rstrip("/")


def read_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """One row per evidence file below ``folder``: id, transaction_id, file_name,
    file_type and file, its content.  Files and folders whose names start with a dot or
    an underscore are passed over.

    One task lists the folders right below ``folder``; the others share them out, list
    what is in them and read it.  No list of files reaches Spark's driver.
    """
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = storage(folder)
        for _ in batches:
            yield pa.record_batch([pa.array([f.path for f in disk.get_file_info(fs.FileSelector(root))], pa.string())], names=["path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = storage(folder)
        paths, contents, size = [], [], 0
        for start in (path for batch in batches for path in batch["path"].to_pylist()):
            found = disk.get_file_info(start)
            for file in [found] if found.is_file else disk.get_file_info(fs.FileSelector(start, recursive=True)):
                below = file.path[len(root):]
                if not file.is_file or _HIDDEN.search(below):
                    continue
                with disk.open_input_stream(file.path, compression=None) as content:
                    contents.append(content.read())
                paths.append(below)
                size += len(contents[-1]) + len(below)
                if size >= BATCH_BYTES:
                    yield pa.record_batch([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], names=["path", "content"])
                    paths, contents, size = [], [], 0
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], names=["path", "content"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.range(0, 1, 1, 1).mapInArrow(top, "path string").repartition(tasks, "path").mapInArrow(read, "path string, content binary")
    part = lambda k: F.regexp_extract(F.col("path"), _PATH, k)
    # a folder's mark follows a slash, and no encoded text holds one
    return files.select(
        part(2).cast("long").alias("id"), F.when(part(1) != "none", part(1)).cast("long").alias("transaction_id"),
        F.url_decode(F.regexp_replace(part(4), "/n", "")).alias("file_name"),
        F.url_decode(F.regexp_replace(part(3), "/t", "")).alias("file_type"), F.col("content").alias("file"))
