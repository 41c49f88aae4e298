"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Words are runs of digits, letters a-z (after lower-casing A-Z) and non-ASCII characters. Every run
of ``window`` consecutive words of a benchmark item is a pattern; an item with fewer words is one
shorter pattern. The search looks at the last two words of the current position: the shift table
says how far to skip when that pair cannot end a pattern; where it can, the patterns of its suffix
bucket are compared word for word.

Null or empty documents have no words and no hits; null or empty items have no patterns. An item with
a null id marks words like any other but is not listed. Rows that share an item id count as one item.
Documents are judged row by row, so repeated rows and keys give repeated results.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.udfs import per_text

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WINDOW = 10
BLOCK_BYTES = 32 << 20
HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>>"

Pattern = tuple[bytes, ...]


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length, in words."""

    def __init__(self, length: int, patterns: dict[Pattern, set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest_skip = length - self.block + 1
        self.shift: dict[Pattern, int] = {}
        self.buckets: dict[Pattern, dict[bytes, list[tuple[Pattern, set[str]]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.longest_skip), length - end)
            suffix = self.buckets.setdefault(pattern[length - self.block:], {})
            suffix.setdefault(pattern[0], []).append((pattern, items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """(first word, item ids) of every pattern occurrence, from left to right."""
        length, block, skip, shift = self.length, self.block, self.longest_skip, self.shift
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, skip)
            if step:
                end += step
                continue
            start = end - length
            for pattern, items in self.buckets[last].get(words[start], ()):
                if all(a == b for a, b in zip(pattern, words[start:end])):
                    yield start, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    """One search for each pattern length that the items have."""
    by_length: dict[int, dict[Pattern, set[str]]] = defaultdict(dict)
    for item, text in items:
        words = words_of(text or "")
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            listed = by_length[length].setdefault(tuple(words[start:start + length]), set())
            if item is not None:
                listed.add(item)
    return [PatternSearch(length, patterns) for length, patterns in by_length.items()]


def find_hits(text: str, blocks: Iterable[list[PatternSearch]]) -> dict:
    words = words_of(text)
    hit, found = bytearray(len(words)), set()
    for searches in blocks:
        for search in searches:
            for start, items in search.occurrences(words):
                hit[start:start + search.length] = b"\1" * search.length
                found |= items
    return {"n_words": len(words), "n_hit": hit.count(1), "items": sorted(found)}


_searches: dict[str, list[PatternSearch]] = {}


def _blocks(benchmark: list[tuple[str, Broadcast]], window: int) -> Iterable[list[PatternSearch]]:
    """The searches of each block in turn; a worker keeps the tables of one block at a time."""
    for name, items in benchmark:
        if name not in _searches:
            _searches.clear()
            _searches[name] = build_searches(items.value, window)
        yield _searches[name]


def benchmark_hits(benchmark: DataFrame, window: int = WINDOW, text: str = "text", item: str = "item_id",
                   item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> Column:
    """For a text column: its words, the words inside benchmark patterns, and the items found.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, so neither the driver nor
    a worker holds tables for more than one block, however large the benchmark is.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    count = 1 + size // block_bytes
    blocks = []
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(count)) == i).collect()
        value = [(r["item"], r["words"]) for r in rows]
        blocks.append((uuid.uuid4().hex, spark.sparkContext.broadcast(value)))
    return per_text(lambda value: find_hits(value, _blocks(blocks, window)), HITS)(F.col(text))


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` and ``items``, the sorted ids of the items found in it."""
    hits = benchmark_hits(benchmark, window, text)
    return documents.select(F.col(key), hits.alias("hits")).select(key, "hits.*")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        text: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark pattern."""
    return documents.where(benchmark_hits(benchmark, window, text)["n_hit"] == 0)
