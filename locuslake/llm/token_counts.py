"""Token counts of a byte-level BPE vocabulary, without producing the tokens.

A text is cut at special strings, then into words as the vocabularies' usual pattern does: contractions,
letters, numbers, other signs and white space. Each word starts as its UTF-8 bytes. Of the adjacent
pairs that the vocabulary can merge, the one of lowest rank, leftmost first, is merged until none is
left. The count of a word is its number of bytes minus its number of merges.

Texts are counted many at a time: their words are found with array operations, and each different word
is merged once, together with all others of its length. Long words are merged alone, with a heap.

Null and empty texts count 0 tokens. Repeated rows and repeated or null keys need no care, and other
columns are not read.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SIGN, LETTER, NUMBER, SPACE, END = range(5)  # kinds of characters, and the end of a part
PART_LENGTH = 1 << 21  # characters that are counted at a time
LONGEST_TOGETHER = 256  # bytes of words that are merged with others


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def character_kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    characters = "".join(map(chr, range(0x110000)))
    for kind, members in (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+"):
        for run in regex.finditer(members, characters):
            kinds[run.start():run.end()] = kind
    return kinds


class TokenCounter:
    """Counts the tokens of texts for one vocabulary file in the tokenizers JSON format."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.prefix = " " if split.get("add_prefix_space") else ""
        specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))
                                      or r"(?!)")
        self.gap = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
        self.alphabet = byte_alphabet()
        self.kinds = character_kinds()

        # Symbols as numbers: bytes are their own, merged symbols follow. A pair is one number of both.
        numbers = {sign: byte for byte, sign in self.alphabet.items()}
        for left, right in self.ranks:
            for symbol in (left, right, left + right):
                numbers.setdefault(symbol, len(numbers))
        self.unmerged = len(merges)  # the rank of pairs that do not merge
        self.merged = np.zeros(len(merges), np.int32)
        for (left, right), rank in self.ranks.items():
            self.merged[rank] = numbers[left + right]
        pairs = sorted((numbers[left] << 32 | numbers[right], rank) for (left, right), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array([*pairs, (1 << 62, self.unmerged)], np.int64).T.copy()
        every = np.arange(256)
        self.byte_ranks = self._ranks(every[:, None], every)

    def count(self, text: str) -> int:
        return int(self.count_all([text])[0])

    def count_all(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        parts, owners, length = [], [], 0
        for owner, text in enumerate(texts):
            plain = self.specials.split(text)
            totals[owner] = len(plain) - 1
            for part in (part for piece in plain for part in self._parts(piece)):
                parts.append(part)
                owners.append(owner)
                length += len(part)
                if length >= PART_LENGTH:
                    np.add.at(totals, owners, self._count_parts(parts))
                    parts, owners, length = [], [], 0
        if parts:
            np.add.at(totals, owners, self._count_parts(parts))
        return totals

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length, cut before white space, where a word always ends."""
        if text and self.prefix and not text.startswith(self.prefix):
            text = self.prefix + text
        start = 0
        while len(text) - start > PART_LENGTH and (gap := self.gap.search(text, start + PART_LENGTH)):
            yield text[start:gap.start()]
            start = gap.start()
        if start < len(text):
            yield text[start:]

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        """The number of tokens of each part; each different word is counted once."""
        words, ends = self._words(parts)
        different = words.dictionary_encode()
        counts = self._count_words(different.dictionary)[different.indices.to_numpy()]
        counts[ends] = 0
        return np.diff(np.cumsum(counts)[ends], prepend=0)

    def _words(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all parts in UTF-8, and the places of the null characters put after each part."""
        joined = "\0".join([*parts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        kinds = self.kinds[points]
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        kinds[ends] = END

        # A word starts where the kind changes. A blank before a word belongs to it, and so the last
        # white space before a word is apart from the white space before it.
        space = kinds == SPACE
        wordlike = kinds < SPACE
        starts = np.ones(len(kinds), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) & ~(wordlike[1:] & (points[:-1] == ord(" ")))
        starts[:-1] |= space[:-1] & wordlike[1:]
        # An apostrophe that starts a word may start a contraction. The next word starts right after it.
        apostrophes = np.flatnonzero(starts & (points == ord("'")))
        for ending in "s", "t", "m", "d", "re", "ve", "ll":
            found = apostrophes
            for i, letter in enumerate(ending, 1):
                found = found[points[np.minimum(found + i, len(points) - 1)] == ord(letter)]
            starts[found + 1] = False
            starts[found + len(ending) + 1] = True

        sizes = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.append((np.cumsum(sizes, dtype=np.int64) - sizes)[starts], sizes.sum(dtype=np.int64))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode("utf-8", "replace"))])
        return words, np.cumsum(starts)[ends] - 1

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each word.

        From the longest words down, all words of as many symbols merge one pair each, and so join
        the words that have one symbol less.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        counts = np.diff(offsets)
        of_size = {size: np.flatnonzero(counts == size) for size in np.unique(counts).tolist()}
        for size in [size for size in of_size if size > LONGEST_TOGETHER]:
            for word in of_size.pop(size).tolist():
                counts[word] = self.count_word(words[word].as_py().decode("utf-8"))

        longest = max(of_size, default=1)
        owners = np.empty(0, np.int64)
        symbols, ranks = np.empty((0, longest), np.int32), np.empty((0, longest - 1), np.int32)
        for size in range(longest, 1, -1):
            if size in of_size:
                new = data[offsets[of_size[size]][:, None] + np.arange(size)]
                owners = np.concatenate([owners, of_size[size]])
                symbols = np.concatenate([symbols, new])
                ranks = np.concatenate([ranks, self.byte_ranks[new[:, :-1], new[:, 1:]]])
            place = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(place)), place]
            merging = lowest < self.unmerged
            counts[owners[~merging]] = size
            owners, symbols, ranks, place = owners[merging], symbols[merging], ranks[merging], place[merging]

            row = np.arange(len(owners))
            symbols[row, place] = self.merged[lowest[merging]]
            kept = np.ones(symbols.shape, bool)
            kept[row, place + 1] = False
            symbols = symbols[kept].reshape(len(owners), size - 1)
            ranks = ranks[kept[:, 1:]].reshape(len(owners), size - 2)
            for left in place - 1, place:
                beside = np.flatnonzero((left >= 0) & (left < size - 2))
                at = left[beside]
                ranks[beside, at] = self._ranks(symbols[beside, at], symbols[beside, at + 1])
        counts[owners] = 1
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found], self.unmerged).astype(np.int32)

    def count_word(self, word: str) -> int:
        """Bytes of the word minus the merges that its pairs allow."""
        symbols = [self.alphabet[b] for b in word.encode("utf-8", "replace")]
        size, ranks = len(symbols), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i) for i in range(size - 1)
                if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            # A merge beside this pair may have changed or consumed one of its symbols.
            if not symbols[left] or right >= size or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            merges += 1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (new := ranks.get((symbols[left], symbols[following]))) is not None:
                    heapq.heappush(heap, (new, left))
            if (previous := before[left]) >= 0:
                if (new := ranks.get((symbols[previous], symbols[left]))) is not None:
                    heapq.heappush(heap, (new, previous))
        return size - merges


def token_count(spark: SparkSession, vocabulary_file: str, text: str = "text") -> Column:
    """Number of tokens in the text column; the vocabulary (a few MB) is broadcast once."""
    with open(vocabulary_file, encoding="utf-8") as source:
        vocabulary = spark.sparkContext.broadcast(source.read())

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(vocabulary).count_all([value or "" for value in texts.to_pylist()]))

    return count.asNondeterministic()(F.col(text))


_counters: dict[str, TokenCounter] = {}


def _counter(vocabulary: Broadcast) -> TokenCounter:
    """The worker's counter for a vocabulary, kept over batches and tasks."""
    if vocabulary.value not in _counters:
        _counters.clear()
        _counters[vocabulary.value] = TokenCounter(vocabulary.value)
    return _counters[vocabulary.value]


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int = 512,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    tokens = token_count(documents.sparkSession, vocabulary_file, text)
    return (documents
            .select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
