"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damage.

Archives hold one gzip member for each record. Spark's text sink writes them, so commits, retries and
any file system that Spark knows work as for other tables: the members are the lines, and the line
separator is a gzip member without content, which decompresses to nothing.

The reader checks each member (checksum) and record (version line, length, closing line breaks, payload
digest). After a failed check it searches for the next gzip signature or version line that holds a valid
record and goes on from there; the bytes between are reported as a gap. It does the same inside a member
that holds several records, and keeps those that come before a damaged or missing part of the member.

A null page is an empty payload. Of equal payloads the one with the smallest key is stored and the others
refer to it; null keys come last, and of rows that share the key one is stored. An empty table makes an
archive without records. Records that no reader can interpret are gaps, never errors.

Archives of other writers may state digests by several algorithms, as hexadecimal, base32 or base64 text, over the
body as sent or as decoded from chunks; digests by unknown algorithms are not checked. Payloads are returned decoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm.storage import numbered, written
from locuslake.llm.udfs import per_text

NO_CONTENT = gzip.compress(b"", mtime=0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
NEXT_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
CHUNK = 1 << 16
DIGESTS = frozenset(("md5", "sha1", "sha256", "sha512"))
CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")
RECORD_SCHEMA = ("path string, offset bigint, length bigint, problem string, record_type string, record_id string, "
                 "refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _has_digest(payload: bytes, stated: str) -> bool:
    """Whether the payload has the stated digest, ``algorithm:value``; true for algorithms that are not known."""
    algorithm, _, value = stated.rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    if algorithm not in DIGESTS:
        return True
    digest, value = hashlib.new(algorithm, payload).digest(), value.strip().rstrip("=")
    return (value.lower() in (digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower())
            or value == base64.b64encode(digest).decode().rstrip("="))


def _unchunked(body: bytes) -> bytes | None:
    """The content of a body sent in chunks, or None if it does not consist of whole chunks."""
    parts, at = [], 0
    while head := CHUNK_HEAD.match(body, at):
        end = head.end() + int(head[1], 16)
        if end == head.end():
            return b"".join(parts)
        parts.append(body[head.end():end])
        at = end + 2
    return None


def record_member(row: dict) -> bytes:
    """One gzip member with the response or revisit record of a page."""
    payload = (row["html"] or "").encode("utf-8", "replace")
    first = row["first_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    url = re.sub(r"\s+", "%20", (row["url"] or "").strip())
    headers = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if first else "",
        "WARC-Refers-To": f"<{first}>" if first else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each page to a new folder of archives.

    Record ids are ``urn:page:<key>:<row>``, where the row number tells pages with equal keys apart.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = numbered(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html")), "numbered-pages")
    rows = rows.withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.col("row").cast("string"))
    firsts = written(rows.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("unkeyed"), "key", "row")).alias("first"),
                                                F.count("*").alias("copies"))
                     .where("copies > 1").select("digest", F.col("first.key").alias("key"), F.col("first.row").alias("row"))
                     .select("digest", name.alias("first_id")), "equal-pages")
    records = rows.withColumn("record_id", name).join(firsts, "digest", "left").select(F.struct(
        "url", "html", "record_id", F.lit(date).alias("date"),
        F.when(F.col("first_id") != F.col("record_id"), F.col("first_id")).alias("first_id")).alias("record"))
    (records.select(per_text(record_member, "binary")("record").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", NO_CONTENT.decode("latin-1")).text(path))


def _member(data: memoryview, start: int) -> tuple[bytes, int | None]:
    """Content of the gzip member at ``start`` and its end; if it is damaged, what comes before the damage and None."""
    inflate, at, parts = zlib.decompressobj(31), start, []
    step = CHUNK
    while not inflate.eof:
        if at >= len(data):
            return b"".join(parts), None
        before = inflate.copy() if step > 1 else None
        try:
            parts.append(inflate.decompress(data[at:at + step]))
            at += step
        except zlib.error:
            if before is None:
                return b"".join(parts), None
            inflate, step = before, max(1, step // 16)  # closer to the damage
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data)


def _record(data: bytes | memoryview, start: int) -> tuple[dict, int] | None:
    """Fields and end of the record at ``start``, or None if it fails a check."""
    head_end, size = -1, 1 << 12
    while head_end < 0 and size <= 1 << 20:  # headers are short; do not copy whole archives for them
        head = bytes(data[start:start + size])
        head_end = head.find(b"\r\n\r\n")
        if len(head) < size:
            break
        size *= 4
    if head_end < 0 or not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return None
    fields = dict(re.findall(r"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*)", head[:head_end].decode("utf-8", "replace")))
    fields = {name.lower(): value for name, value in fields.items()}
    length = fields.get("content-length", "")
    block_start = start + head_end + 4
    if not re.fullmatch("[0-9]{1,18}", length) or bytes(data[block_start + int(length):block_start + int(length) + 4]) != b"\r\n\r\n":
        return None
    block = bytes(data[block_start:block_start + int(length)])
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind == "revisit":
        stated = re.search(rb"(?i)content-length:\s*(\d{1,18})\b", http)
        size, digest = int(stated[1]) if stated else None, digest.removeprefix("sha1:")
    else:
        content = _unchunked(payload) if re.search(rb"(?i)\ntransfer-encoding:[^\r\n]*chunked", http) else None
        if digest and not _has_digest(payload, digest) and (content is None or not _has_digest(content, digest)):
            return None
        payload = payload if content is None else content
        size, digest = len(payload), payload_digest(payload)
    return {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "url": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest or None,
            "payload": None if kind == "revisit" else payload}, block_start + int(length) + 4


def _member_rows(content: bytes) -> list[dict]:
    """Records inside a member in order; a row with a ``problem`` stands for content between them."""
    rows, at, gap = [], 0, None
    while at < len(content):
        found = _record(content, at)
        if found is None:
            gap = at if gap is None else gap
            following = NEXT_VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            rows.append({"problem": f"no valid record in bytes {gap} to {at} of the member's content"})
            gap = None
        rows.append(found[0])
        at = found[1]
    if gap is not None:
        rows.append({"problem": f"no valid record in bytes {gap} to {at} of the member's content"})
    return rows


def _records_at(data: memoryview, start: int) -> tuple[list[dict], int | None] | None:
    """All records of the member, or the one plain record, at ``start``; and where it ends, if that is known."""
    if data[start:start + 2] != b"\x1f\x8b":
        found = _record(data, start)
        return found and ([found[0]], found[1])
    content, end = _member(data, start)
    rows = _member_rows(content)
    if content and all("problem" in row for row in rows) or end is None and not rows:
        return None
    return rows, end


def salvage(content: bytes) -> Iterator[dict]:
    """Records of an archive in order; a row with a ``problem`` stands for bytes that hold none.

    Offset and length are those of the gzip member or plain record in the archive. Of a damaged member,
    the records before the damage are kept, and it ends where the next member or record is found.
    Damage may be noticed late, so of these records only those with a payload digest are sure to be intact.
    """
    data, at, gap = memoryview(content), 0, None

    def after(place: int) -> int:
        following = NEXT_START.search(content, place + 1)
        return following.start() if following else len(data)

    while at < len(data):
        found = _records_at(data, at)
        if found is None:
            gap = at if gap is None else gap
            at = after(at)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": "no valid record"}
            gap = None
        records, end = found
        damaged, end = end is None, after(at) if end is None else end
        for record in records:
            yield {"offset": at, "length": end - at, **record}
        if damaged:
            yield {"offset": at, "length": end - at, "problem": "the gzip member is damaged after these records"}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": "no valid record"}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``; gaps have a ``problem`` and no record fields.

    One task reads one archive at a time. Without ``payloads`` they are checked but not returned.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in ("offset", "length", "payload_bytes") else pa.string())
                            for n in names])
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for record in salvage(content.as_py()):
                    payload = record.pop("payload", None)
                    rows.append({"path": file.as_py(), "payload": payload if payloads else None, **record})
                    held += len(payload or b"") * payloads + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)
