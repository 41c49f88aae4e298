"""Documents linked by the Jaccard similarity of their word shingles, with adaptive multi-match prefixes.

Texts are lower-cased (A-Z) and split at ASCII white space; a text's set holds its distinct runs of
``width`` words, or its whole word sequence if it is shorter. Documents with equal sets are one node.

All shingles have one global order, the rarest first, by a table of counts over the whole corpus. Two
sets of the wanted similarity share at least k shingles among the first ones of each, where "first"
means the share that may differ, plus k. Each set picks its own k: a longer prefix costs more index rows
but leaves fewer pairs to verify, and the counts tell which is cheaper. A pair is verified if it shares as
many prefix shingles as its two prefixes and sizes require, which is k at least.

A shingle that very many sets have in their prefix would make a pair of every two of them. There, all
sets are first compared with one typical set. Those that link to it are in one component already, so
only the others need to be paired with the rest.

Null and empty texts, and texts without words, have no shingles and no links. Documents without links
are their own component. Rows that share a key count as separate texts, but a component is named by the
smallest key in it; null keys are named only if there is no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from locuslake.llm.components import connected_components
from locuslake.llm.storage import numbered, written

# Lower case for A-Z, and one sign for every kind of ASCII white space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
BYTE_HASHES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)
BYTE_HASHES[32] = 0
PLACES = np.random.default_rng(21).integers(0, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTERS = 1 << 20
BLOCK = 1 << 16
MAX_MATCHES = 8
VERIFY_COST = 30.0
CROWDED = 64


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, summed from hashes of its bytes at their places."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1])[:len(inside)])
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(data) + starts[0])))
    return np.add.reduceat(BYTE_HASHES.take(data) * PLACES.take(place, mode="wrap"), starts - starts[0])


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for offset in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * MULTIPLIER + words[offset:len(words) - width + 1 + offset]
    runs ^= runs >> np.uint64(32)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _keyed(key: Column, text: Column) -> list[Column]:
    return [key.cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).alias("text")]


def survey(rows: DataFrame, width: int) -> DataFrame:
    """Size and digest of each shingle set, and at the end of each task its table of shingle counts."""
    row = rows.schema["row"].dataType
    names = {"row": to_arrow_type(row), "doc": pa.int64(), "size": pa.int64(), "node": pa.binary(),
             "block": pa.int32(), "counts": pa.binary()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(COUNTERS, np.uint32), [], 0
        for batch in batches:
            sizes, nodes = [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text.as_py(), width)
                sizes.append(len(shingles))
                nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                waiting.append((shingles & np.uint64(COUNTERS - 1)).astype(np.int32))
                held += len(shingles)
                if held > COUNTERS:
                    counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS).astype(np.uint32)
                    waiting, held = [], 0
            blank = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc"], pa.array(sizes, pa.int64()),
                                              pa.array(nodes, pa.binary()), *blank], list(names))
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS).astype(np.uint32)
        blocks = [{"block": i, "counts": part.tobytes()} for i, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()]
        yield pa.RecordBatch.from_pylist(blocks, pa.schema(list(names.items())))

    return rows.mapInArrow(measure, f"row {row.simpleString()}, doc bigint, size bigint, node binary, block int, counts binary")


def shingle_counts(surveyed: DataFrame) -> np.ndarray:
    """The count tables of all tasks added up: a few MB, however large the corpus is."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_pylist([{"block": b, "counts": s.tobytes()} for b, s in sums.items()],
                                         pa.schema([("block", pa.int32()), ("counts", pa.binary())]))

    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint64)
    parts = surveyed.where("block IS NOT NULL").select("block", "counts").repartition("block")
    for part in parts.mapInArrow(add, "block int, counts binary").collect():
        total[part["block"]] = np.frombuffer(part["counts"], np.uint64)
    return total.ravel()


def choose_prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """The prefix of a set, its length less the size of the set, and the count of its rarest shingle.

    A prefix for k matches costs a look at every set that shares one of its shingles, and a verification
    for at most a k-th of these.
    """
    seen = counts[shingles & np.uint64(COUNTERS - 1)]
    order = np.lexsort((shingles, seen))
    overlap = -(-percent * len(shingles) // 100)
    matches = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    found = np.cumsum(seen[order].astype(float))[len(shingles) - overlap + matches - 1]
    best = int(np.argmin(found * (1 + VERIFY_COST / matches)))
    length = len(shingles) - overlap + 1 + best
    prefix = order[:length]
    return shingles[prefix[seen[prefix] > 1]], length - len(shingles), int(seen[order[0]])


def prefix_index(rows: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """A row for each prefix shingle that may occur in another set."""
    names = ["shingle", "node", "size", "reach", "common"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[bytes] = set()
        for batch in batches:
            found = []
            for text in batch["text"]:
                shingles = shingle_hashes(text.as_py(), width)
                node = xxhash.xxh3_128_digest(shingles.tobytes())
                if len(shingles) and node not in done:
                    done.add(node)
                    prefix, reach, common = choose_prefix(shingles, counts.value, percent)
                    found.append((prefix, node, len(shingles), reach, common))
            if found:
                lengths = [len(f[0]) for f in found]
                columns = [pa.array(np.repeat(np.array([f[i] for f in found], np.int64), lengths)) for i in (2, 3, 4)]
                nodes = pa.array([f[1] for f in found], pa.binary()).take(pa.array(np.repeat(np.arange(len(found)), lengths)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)), nodes, *columns], names)

    index_rows = rows.mapInArrow(index, "shingle bigint, node binary, size bigint, reach bigint, common bigint")
    return (index_rows.repartition("shingle").dropDuplicates(["shingle", "node"])
            .withColumn("members", F.expr("count(*) OVER (PARTITION BY shingle)")).where("members > 1"))


def _close(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size")


def verified(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose texts reach the similarity."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "row")
    texts = written(rows.join(needed, "row").select("node", "text"), "candidate-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            kept = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b.as_py() != last:
                    last, right = b.as_py(), shingle_hashes(text_b.as_py(), width)
                kept.append(similar(shingle_hashes(text_a.as_py(), width), right, percent))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary"), "links")


def star_links(crowded: DataFrame, rows: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of the sets that share a frequent shingle to the most typical of them."""
    centres = crowded.groupBy("shingle").agg(F.max(F.struct("common", "node", "size")).alias("c")).select("shingle", "c.*")
    pairs = (crowded.alias("x").join(centres.alias("y"), "shingle").where(_close("x", "y", percent))
             .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).where("a <> b").distinct())
    return verified(written(pairs, "star-pairs"), rows, nodes, width, percent)


def _required(percent: int) -> Column:
    """Common shingles that come early enough to be in both prefixes, if x and y have the similarity.

    Their overlap follows from their sizes; the prefixes miss only a part of it.
    """
    overlap = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    return F.least("x.reach", "y.reach") + overlap


def quiet_candidates(quiet: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share as many prefix shingles as they must, none of them frequent."""
    pairs = quiet.alias("x").join(quiet.alias("y"), "shingle").where((F.col("x.node") > F.col("y.node")) & _close("x", "y", percent))
    return (pairs.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            .agg(F.count("*").alias("common"), F.max(_required(percent)).alias("required")).where("common >= required").select("a", "b"))


def crowded_candidates(crowded: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs among sets with frequent shingles that are not in one component already.

    Near copies of a text mostly have the same frequent shingles in their prefixes. Sets alike in these,
    in size and in component are compared as one, and only promising groups are taken apart again. Two
    groups that share r shingles meet at one that is not among the last r - 1 of either, the most frequent.
    """
    alike = (crowded.groupBy("node", "size", "reach").agg(F.sort_array(F.collect_list(F.struct("members", "shingle"))).alias("listed"))
             .join(known, "node", "left").select("node", "size", "reach", "component", F.col("listed.shingle").alias("shingles"))
             .withColumn("alike", F.xxhash64("shingles", "size", "reach", "component")))
    alike = written(alike, "crowded-sets")
    groups = written(alike.groupBy("alike").agg(*[F.first(c).alias(c) for c in ("shingles", "size", "reach", "component")]), "crowded-groups")
    places = groups.select("alike", "size", "reach", "component", F.size("shingles").alias("listed"), F.posexplode("shingles").alias("place", "shingle"))
    apart = ~F.coalesce(F.col("x.component") == F.col("y.component"), F.lit(False))
    early = ((F.col("x.place") + _required(percent) <= F.col("x.listed")) & (F.col("y.place") + _required(percent) <= F.col("y.listed")))
    meeting = (places.alias("x").join(places.alias("y"), "shingle")
               .where((F.col("x.alike") >= F.col("y.alike")) & apart & early & _close("x", "y", percent))
               .select(F.col("x.alike").alias("a"), F.col("y.alike").alias("b"), _required(percent).alias("required")).distinct())
    lists = groups.select("alike", "shingles")
    pairs = (meeting.join(lists.withColumnsRenamed({"alike": "a", "shingles": "left"}), "a")
             .join(lists.withColumnsRenamed({"alike": "b", "shingles": "right"}), "b")
             .where(F.size(F.array_intersect("left", "right")) >= F.col("required")).select("a", "b"))
    members = alike.select("alike", "node")
    return (pairs.join(members.withColumnsRenamed({"alike": "a", "node": "x"}), "a")
            .join(members.withColumnsRenamed({"alike": "b", "node": "y"}), "b")
            .where((F.col("a") != F.col("b")) | (F.col("x") > F.col("y")))
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")))


def find_links(rows: DataFrame, nodes: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect all pairs of the wanted similarity."""
    index = written(prefix_index(rows, counts, width, percent), "shared-shingles")
    # Whether a pair shares enough shingles is only known from all of them, frequent or not.
    frequent = index.where(F.col("members") > CROWDED)
    inside = frequent.select("node").distinct()
    crowded = index.join(inside, "node", "left_semi")
    stars = star_links(frequent, rows, nodes, width, percent)
    quiet = index.where(F.col("members") <= CROWDED)
    pairs = quiet_candidates(quiet, percent)
    others = crowded_candidates(crowded, connected_components(stars), percent)
    return stars.union(verified(written(pairs.union(others).distinct(), "candidate-pairs"), rows, nodes, width, percent))


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``row``, a number that tells rows with equal keys apart, key, ``n_shingles``,
    ``component_id``, and ``first``, which is true for one document of each component, the one with the
    smallest key."""
    return link_rows(numbered(documents.select(*_keyed(F.col(key), F.col(text))), "numbered-texts"), width, percent, key)


def link_rows(rows: DataFrame, width: int, percent: int, key: str) -> DataFrame:
    """The result of ``link_documents`` for rows of (row, doc, text).

    Rows with the same ``row`` must be equal; all of them are ``first`` if one is.
    """
    spark = rows.sparkSession
    surveyed = written(survey(rows, width), "shingle-sets")
    if not _repeated(surveyed.where("block IS NULL")).isEmpty():
        rows = rows.dropDuplicates(["row"])
    counts = spark.sparkContext.broadcast(shingle_counts(surveyed))
    texts = surveyed.where("block IS NULL").drop("block", "counts")
    order = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row")
    nodes = texts.where("node IS NOT NULL").groupBy("node").agg(F.min(order).alias("least"))
    links = find_links(rows, nodes.select("node", "least.row"), counts, width, percent)
    groups = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("least").alias("least"))
    named = groups.select("node", "component").join(names, "component").select("node", "least")
    own = F.coalesce("least", order)
    return texts.join(named, "node", "left").select(
        "row", F.col("doc").alias(key), F.col("size").alias("n_shingles"), own["doc"].alias("component_id"),
        (own["row"] == F.col("row")).alias("first"))


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row").agg(F.count("*").alias("times")).where("times > 1").select("row")


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, without those linked to one with a smaller key.

    A digest of key and text stands for each document in all tables, so the documents are not copied.
    """
    digest = F.unhex(F.md5(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(text, F.lit("")))))
    rows = documents.select(digest.alias("row"), *_keyed(F.col(key), F.col(text)))
    linked = written(link_rows(rows, width, percent, key).select("row", "first"), "linked-rows")
    packed = documents.select(digest.alias("row"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    kept = packed.join(linked.where("NOT first").select("row"), "row", "left_anti")
    repeated = written(_repeated(linked.where("first")), "repeated-rows")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "row", "left_anti").union(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("document.*")
