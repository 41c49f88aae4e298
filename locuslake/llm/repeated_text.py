"""Removal of repeated text: every byte inside a string of 100 bytes that also starts earlier.

Strings are compared byte for byte over all documents, in the order of document key and start. No suffix
array of the whole corpus is built. Instead, each 100-byte window is assigned to its anchor, the 32-byte
string in it with the lowest hash; equal windows have equal anchors. Neighbouring windows with the same
anchor form a segment, and three cases remain:

* A segment whose bytes occur earlier as a segment is repeated as a whole. A hash join finds these.
* Segments that share an anchor but differ, as at the ends of a copied passage, are compared window by
  window. They are dealt out by anchor to tasks of bounded size, which sort the windows into a suffix
  array and compute the longest previous factor of each from the nearest smaller positions before and
  after it in suffix order. A window repeats an earlier one if that factor spans it.
* An anchor with very many different segments would overfill a task; its windows are joined by hash.

Null, empty and short texts (under 100 bytes) lose nothing. Documents with a null key come last. Rows
that share a key are told apart by a hash of their text; rows equal in both count as one document, so
they are no repeats of each other and get equal results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.storage import written
from locuslake.llm.udfs import per_text

WINDOW = 100
ANCHOR = 32
SPAN = WINDOW - ANCHOR + 1  # anchors to choose from in a window
TASK_SEGMENTS = 5_000
MAX_SHARED = 5_000
PIECE_BYTES = 1 << 23
LAST_KEY = (1 << 63) - 1
MULTIPLIER = 0x9E3779B97F4A7C15
SEGMENTS = "anchor bigint, content bigint, doc bigint, version int, start bigint, windows int, again boolean"


def _runs(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over each run of ``length`` values, by doubling."""
    done = 1
    while 2 * done <= length:
        values = combine(values[:-done], values[done:])
        done *= 2
    return values if done == length else combine(values[:done - length], values[length - done:])


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ANCHOR-byte string; ANCHOR is a power of two."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
    hashes ^= hashes >> np.uint64(33)
    length = 1
    while length < ANCHOR:
        hashes = hashes[:-length] * np.uint64(pow(MULTIPLIER, length, 1 << 64)) + hashes[length:]
        length *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def segments_of(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first window and number of windows of each segment, for pieces of the text."""
    for piece in range(0, len(text) - WINDOW + 1, PIECE_BYTES):
        hashes = _anchor_hashes(np.frombuffer(text, np.uint8, min(PIECE_BYTES + WINDOW - 1, len(text) - piece), piece))
        # The place in the low bits makes the leftmost of equal hashes the anchor.
        places = np.arange(len(hashes), dtype=np.uint64)
        lowest = _runs((hashes & np.uint64(~0xFFFFFF & (1 << 64) - 1)) | places, SPAN, np.minimum) & np.uint64(0xFFFFFF)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(lowest)) + 1])
        yield (hashes[lowest[starts].astype(np.int64)].view(np.int64), starts + piece,
               np.diff(np.append(starts, len(lowest))))


def find_segments(documents: DataFrame, firsts: bool) -> DataFrame:
    """A row for each segment; with ``firsts``, only the first of equal ones in an Arrow batch.

    Dropping the others early keeps a passage that many documents share from flooding one task;
    ``again`` marks that there were others.
    """
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("version", pa.int32()),
                        ("start", pa.int64()), ("windows", pa.int32()), ("again", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, version, text in zip(batch["doc"], batch["version"], batch["text"].cast(pa.binary())):
                text = text.as_py()
                for anchors, starts, windows in segments_of(text):
                    ends = starts + windows + (WINDOW - 1)
                    content = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
                    found.append((anchors, content.view(np.int64), np.full(len(starts), doc.as_py()),
                                  np.full(len(starts), version.as_py(), np.int32), starts, windows.astype(np.int32)))
            if not found:
                continue
            columns = [np.concatenate(column) for column in zip(*found)]
            again = np.zeros(len(columns[0]), bool)
            if firsts:
                order = np.lexsort((columns[4], columns[3], columns[2], columns[1], columns[0]))
                same = np.zeros(len(order), bool)
                same[1:] = ((columns[0][order[1:]] == columns[0][order[:-1]]) & (columns[1][order[1:]] == columns[1][order[:-1]]))
                again = np.append(same[1:], False)[~same]
                columns = [column[order[~same]] for column in columns]
            for low in range(0, len(again), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[low:low + 200_000]) for c in (*columns, again)], schema=schema)

    return documents.where(F.octet_length("text") >= WINDOW).mapInArrow(find, SEGMENTS)


def longest_previous_factors(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each suffix with one that starts earlier.

    ``order`` lists positions in suffix order; ``shared[i]`` is the common prefix of entries i-1 and i.
    Positions leave the list from the last to the first, so that the neighbours of the one leaving are
    the nearest smaller positions before and after it in suffix order.
    """
    size = len(order)
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    common = [0, *shared[1:].tolist(), 0]
    factors = [0] * size
    for position, at in zip(range(size - 1, -1, -1), rank[::-1].tolist()):
        previous, following = before[at], after[at]
        left, right = common[at], common[following]
        factors[position] = left if left > right else right
        common[following] = right if left > right else left
        if previous >= 0:
            after[previous] = following
        if following < size:
            before[following] = previous
    return np.asarray(factors)


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Segment number and offset of each window that occurs earlier.

    ``texts`` are segments in the order of their documents and starts.
    """
    counts = np.array([len(text) - WINDOW + 1 for text in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    everything = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(everything, WINDOW)[begins[owner] + offset]
    order = np.argsort(windows.view(f"S{WINDOW}").ravel(), kind="stable")
    different = windows[order[1:]] != windows[order[:-1]]
    shared = np.append(0, np.where(different.any(1), different.argmax(1), WINDOW))
    repeated = longest_previous_factors(order, shared) >= WINDOW
    return owner[repeated], offset[repeated]


PIECES = "doc bigint, version int, start bigint, windows int"


def _windows_in_tasks(shared: DataFrame, tasks: int) -> DataFrame:
    """Repeated windows among segments that share an anchor, from suffix arrays."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "start", "version"], ignore_index=True)
        owner, offset = repeated_windows(list(rows["bytes"]))
        begins = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(offset) != 1)))[:len(owner)]
        found = rows.loc[owner[begins], ["doc", "version"]]
        return found.assign(start=rows["start"].to_numpy()[owner[begins]] + offset[begins],
                            windows=np.diff(np.append(begins, len(owner))))

    return shared.withColumn("task", F.pmod("anchor", F.lit(tasks))).groupBy("task").applyInPandas(compare, PIECES)


def _windows_by_hash(crowded: DataFrame) -> DataFrame:
    """Repeated windows among segments whose anchor very many share, by a join on window hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(xxhash.xxh3_128_digest(row["bytes"][i:i + WINDOW]), row["doc"], row["version"], row["start"] + i, 1)
                    for row in batch.to_pylist() for i in range(len(row["bytes"]) - WINDOW + 1)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32()))], ["window", "doc", "version", "start", "windows"])

    windows = crowded.select("bytes", "doc", "version", "start").mapInArrow(split, f"window binary, {PIECES}")
    firsts = windows.groupBy("window").agg(F.min(F.struct("doc", "start", "version")).alias("first"))
    return windows.join(firsts, "window").where(F.struct("doc", "start", "version") > F.col("first")).select(
        "doc", "version", "start", "windows")


def find_repeats(documents: DataFrame) -> DataFrame:
    """Runs of repeated windows of (doc, version, text) rows: (doc, version, start, windows)."""
    place = F.struct("doc", "start", "version")
    contents = (find_segments(documents, firsts=True).repartition("anchor").groupBy("anchor", "content")
                .agg(F.min(F.struct("doc", "start", "version", "windows")).alias("first"),
                     ((F.count("*") > 1) | F.max("again")).alias("again")))
    contents = contents.withColumn("contents", F.expr("count(*) OVER (PARTITION BY anchor)"))
    known = written(contents.where("again OR contents > 1").select("anchor", "content", "again", "contents", "first.*"), "repeated-segments")

    copies = find_segments(documents, firsts=False).join(
        known.where("again").select("anchor", "content", F.struct("doc", "start", "version").alias("first")), ["anchor", "content"])
    whole = copies.where(place > F.col("first")).select("doc", "version", "start", "windows")

    listed = known.where("contents > 1").groupBy("doc", "version").agg(
        F.collect_list(F.struct("anchor", "contents", "start", "windows")).alias("segments"))
    differing = documents.join(listed, ["doc", "version"]).select("doc", "version", F.explode(_cut("text", "segments")).alias("s")).select(
        "doc", "version", "s.*")
    differing = written(differing.distinct(), "differing-segments")
    tasks = 1 + differing.count() // TASK_SEGMENTS
    return (whole.unionByName(_windows_in_tasks(differing.where(F.col("contents") <= MAX_SHARED), tasks))
            .unionByName(_windows_by_hash(differing.where(F.col("contents") > MAX_SHARED))))


def _cut(text: str, segments: str) -> Column:
    """The listed segments of a text with their bytes."""

    def cut(row: dict) -> list[dict]:
        data = row["text"].encode("utf-8", "replace")
        return [{"anchor": s["anchor"], "contents": s["contents"], "start": s["start"],
                 "bytes": data[s["start"]:s["start"] + s["windows"] + WINDOW - 1]} for s in row["segments"]]

    return per_text(cut, "array<struct<anchor: bigint, contents: bigint, start: bigint, bytes: binary>>")(
        F.struct(F.col(text).alias("text"), F.col(segments).alias("segments")))


def cut_repeats(row: dict) -> dict:
    """The text without the bytes of repeated windows, as bytes, and what was removed."""
    data = np.frombuffer((row["text"] or "").encode("utf-8", "replace"), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for run in row["runs"] or ():
        change[run["start"]] += 1
        change[run["start"] + run["windows"] + WINDOW - 1] -= 1
    removed = np.cumsum(change[:-1]) > 0
    kept = data[~removed].tobytes()
    return {"n_bytes": len(data), "n_removed": int(removed.sum()),
            "n_spans": int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)),
            "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept}


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the bytes left.

    ``kept`` is binary, since a repeat may end within a character.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY)).alias("doc"),
                            F.hash(text).alias("version"), F.coalesce(text, F.lit("")).alias("text"))
    runs = find_repeats(rows.select("doc", "version", "text")).groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "windows")).alias("runs"))
    result = per_text(cut_repeats, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string, kept: binary>")
    return (rows.join(runs, ["doc", "version"], "left")
            .select(F.col("key").alias(key), result(F.struct("text", "runs")).alias("r")).select(key, "r.*"))
