"""Parallel download of provider files into a landing folder, with retries and per-file errors.

``fetch_files`` takes ``(source, location)`` rows (a work-list source and where its file can be
fetched: an https URL, or any URI Arrow's file systems open) and copies each file, streamed in
blocks, to ``<landing>/<sha1 of source>``. Files are spread over tasks; a file that still fails
after the retries gets its error in the result and the other files go on. A retry asks the server only
for the bytes still missing, unless the file has changed meanwhile. Parsing then reads the landed
copies, so a file is downloaded once however many passes read it.
"""

from __future__ import annotations

import contextlib
import hashlib
import time
import urllib.request
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from locuslake.sources import readers as R

FETCH_SCHEMA = StructType([
    StructField("source", StringType(), True),
    StructField("location", StringType(), True),
    StructField("landed", StringType(), True),
    StructField("bytes", LongType(), True),
    StructField("attempts", LongType(), True),
    StructField("error", StringType(), True),
])

CHUNK = 4 << 20


def copy_stream(src, dst) -> int:
    """Copy in blocks and return the size; a download that ends before its announced length fails."""
    size = 0
    while chunk := src.read(CHUNK):
        dst.write(chunk)
        size += len(chunk)
    if unread := getattr(src, "length", None):  # HTTP responses count down what is still to come
        raise EOFError(f"download cut short: {unread} bytes missing after {size}")
    return size


def file_version(stream) -> str | None:
    """What an HTTP reply says to tell versions of its file apart; null if it says nothing that is exact."""
    headers = getattr(stream, "headers", None) or {}
    tag = headers.get("ETag")
    return tag if tag and not tag.startswith("W/") else headers.get("Last-Modified")


def open_from(location: str, start: int, version: str | None, opener=None):
    """The file from byte ``start`` on if the server still has that ``version``, else the whole file.

    Returns the stream and the byte it starts at.
    """
    if not location.startswith(("http://", "https://")):
        return R.open_location(location, retries=1), 0
    headers = {"Range": f"bytes={start}-", "If-Range": version} if start and version else {}
    open_url = opener or partial(urllib.request.urlopen, timeout=R.TIMEOUT_SECONDS)
    reply = open_url(urllib.request.Request(location, headers=headers))
    if reply.status != 206:
        return reply, 0
    if headers and reply.headers.get("Content-Range", "").startswith(f"bytes {start}-"):
        return reply, start
    reply.close()
    raise OSError("the server sent another part of the file than asked for")


def fetch_file(location: str, target: str, retries: int = 3, backoff: float = 0.5, opener=None) -> tuple[int | None, int, str | None]:
    """Copy one file; returns its size, or null if it failed, the number of attempts and the last error."""
    out, version, error = None, None, None
    for attempt in range(1, retries + 1):
        try:
            held = out.tell() if version and not out.closed else 0
            source, start = open_from(location, held, version, opener)
            with source:
                if not start:
                    if out:
                        out.close()
                    filesystem, path = R.filesystem_for(target)
                    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out, version = filesystem.open_output_stream(path, compression=None), file_version(source)
                copy_stream(source, out)
            size = out.tell()
            out.close()
            return size, attempt, None
        except Exception as exc:  # retried, then reported for this file only
            error = f"{type(exc).__name__}: {exc}"[:2000]
            if getattr(exc, "code", None) == 416:  # nothing is left behind that byte: start over
                version = None
            if attempt < retries:
                time.sleep(backoff * 2 ** (attempt - 1))
    if out:
        with contextlib.suppress(OSError):
            out.close()
    return None, retries, error


def fetch_files(files: DataFrame, landing: str, retries: int = 3, backoff: float = 0.5,
                num_partitions: int | None = None) -> DataFrame:
    """Copy every file of ``files`` to ``landing``; one result row per file."""
    arrow_out = R.arrow_schema(FETCH_SCHEMA)
    base = landing.rstrip("/")

    def copy(batches):
        for batch in batches:
            out = []
            for source, location in zip(batch.column("source").to_pylist(), batch.column("location").to_pylist()):
                target = f"{base}/{hashlib.sha1(source.encode()).hexdigest()}"
                size, attempts, error = fetch_file(location, target, retries, backoff)
                out.append((source, location, None if error else target, size, attempts, error))
            cols = list(zip(*out)) if out else [[] for _ in arrow_out]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_out)],
                                             schema=arrow_out)

    n = num_partitions or max(1, files.count())
    return files.select("source", "location").repartition(n).mapInArrow(copy, FETCH_SCHEMA)
