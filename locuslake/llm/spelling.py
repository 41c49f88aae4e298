"""Spelling variants: words of a corpus that are one letter away from a much more frequent word.

Words are runs of Latin letters, lower-cased for A-Z only; the vocabulary holds those that are long and
frequent enough. Two words are near if one inserted, deleted or replaced letter makes them equal. A
word's form is its most frequent near word, if that is frequent enough beside it.

The sorted vocabulary is scanned with the edit matrix of every word at once. Only the diagonal band that
one edit can reach is kept. Words that agree with the one before them in their first k letters share its
first k rows, so each row is computed once for a whole range of the list, and a range is skipped as soon
as all entries of its row exceed one edit.

One edit leaves the first or the second half of the shorter word as it is. The vocabulary is therefore
dealt by halves, and each list that a task scans holds words with one half in common: forwards for the
first half, backwards for the second. A task reports sums for each word, never the pairs.

Null and empty texts have no words; repeated rows count each time; an empty table gives an empty result.
Words of any length are compared whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm.storage import written

RUN = regex.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
MIN_LETTERS = 5
MIN_COUNT = 3
RATIO = 2
HELD_WORDS = 1 << 19
LIST_WORDS = 1 << 15
QUERIES = 1 << 13


def count_words(documents: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) for all words of at least ``min_letters`` letters, counted in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word for word in seen if len(word) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([seen[word] for word in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch[0]:
                seen.update(RUN.findall((value.as_py() or "").translate(LOWER)))
                if len(seen) > HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return documents.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class SortedLists:
    """Lists of sorted words, laid end to end, with the letters each word shares with the one before it."""

    def __init__(self, words: list[str], lists: np.ndarray):
        self.sizes = np.array([len(word) for word in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.first = np.searchsorted(lists, lists)
        self.last = np.searchsorted(lists, lists, side="right")
        # -1 at the first word of a list, which shares not even the empty beginning.
        self.shared = np.where(np.arange(len(words)) == self.first, -1, 0)
        alive = np.flatnonzero(self.shared == 0)
        while len(alive):
            depth = self.shared[alive]
            alive = alive[(self.sizes[alive] > depth) & (self.sizes[alive - 1] > depth)]
            depth = self.shared[alive]
            alive = alive[self.letters[self.starts[alive] + depth] == self.letters[self.starts[alive - 1] + depth]]
            self.shared[alive] += 1

    def letter(self, words: np.ndarray, place: int) -> np.ndarray:
        """The letter of each word at a place, 0 behind its end."""
        inside = self.sizes[words] > place
        return np.where(inside, self.letters[np.where(inside, self.starts[words] + place, 0)], 0)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words of the query's list that are exactly one edit away."""
        low, high = self.first[queries], self.last[queries]
        # Row 0 of the matrix in the columns -1, 0 and 1; 2 stands for everything above one edit.
        left, middle, right = np.full(len(queries), 2), np.zeros(len(queries), int), np.ones(len(queries), int)
        found, depth = [], 0
        while len(queries):
            # Ranges of words that agree in one letter more.
            ends = np.flatnonzero(self.shared <= depth)
            begins = ends[self.sizes[ends] > depth]
            a, b = np.searchsorted(begins, low), np.searchsorted(begins, high)
            state = np.repeat(np.arange(len(queries)), b - a)
            low = begins[np.arange(len(state)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[state]]
            high = np.append(ends, len(self.sizes))[np.searchsorted(ends, low, side="right")]
            queries, left, middle, right = queries[state], left[state], middle[state], right[state]
            letter = self.letter(low, depth)
            before = self.letter(queries, depth - 1) if depth else np.zeros(len(queries), int)
            left = np.minimum(middle + 1, left + (letter != before))
            middle = np.minimum(np.minimum(right, left) + 1, middle + (letter != self.letter(queries, depth)))
            right = np.minimum(middle + 1, right + (letter != self.letter(queries, depth + 1)))
            depth += 1
            # The first word of a range may end here.
            over = self.sizes[queries] - depth
            edits = np.select([over == -1, over == 0, over == 1], [left, middle, right], 2)
            hit = (self.sizes[low] == depth) & (edits == 1)
            found.append((queries[hit], low[hit]))
            # Go on where one edit is still possible and more than the query itself is left.
            open_ = (np.minimum(np.minimum(left, middle), right) < 2) & ((high - low > 1) | (low != queries))
            queries, low, high = queries[open_], low[open_], high[open_]
            left, middle, right = left[open_], middle[open_], right[open_]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (queries, queries)


def _near_in_lists(rows: pa.Table) -> pa.RecordBatch:
    """For each word with near words in its list: their number, and the most frequent of them."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    shorter, backwards = rows["shorter"].to_numpy(), rows["backwards"].to_numpy()
    keys = rows["list"].to_pylist()
    lists = np.cumsum([0] + [a != b for a, b in zip(keys, keys[1:])])
    scanned = SortedLists([word[::-1] if back else word for word, back in zip(words, backwards)], lists)
    half = shorter // 2
    codes: dict[str, int] = {}
    first_half = np.array([codes.setdefault(word[:size], len(codes)) for word, size in zip(words, half)])
    alone = scanned.last - scanned.first == 1
    queries = np.flatnonzero(~alone)
    # Rank by frequency; of equally frequent words the smallest comes last and wins.
    order = np.array(sorted(range(len(words)), key=words.__getitem__, reverse=True), int)
    order = order[np.argsort(counts[order], kind="stable")]
    rank = np.empty(len(words), int)
    rank[order] = np.arange(len(words))
    number, best = np.zeros(len(words), int), np.full(len(words), -1)
    for start in range(0, len(queries), QUERIES):
        a, b = scanned.near(queries[start:start + QUERIES])
        # A pair belongs to the list of its shorter word, and to the first half if that agrees.
        own = (np.minimum(scanned.sizes[a], scanned.sizes[b]) == shorter[a]) & ~(backwards[a] & (first_half[a] == first_half[b]))
        np.add.at(number, a[own], 1)
        np.maximum.at(best, a[own], rank[b[own]])
    some = np.flatnonzero(number)
    other = order[best[some]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in some], pa.string()), pa.array(counts[some]), pa.array(number[some]),
         pa.array([words[i] for i in other], pa.string()), pa.array(counts[other])], ["word", "n", "n_near", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, n_near, near, near_n): each word of (word, n) with the number of its near words and the
    most frequent of them, the smallest of equally frequent ones."""
    size = F.char_length("word")
    halves = F.array(*[
        F.struct((size - longer).alias("shorter"), F.lit(backwards).alias("backwards"))
        for longer in (0, 1) for backwards in (False, True)])
    half = F.floor(F.col("shorter") / 2).cast("int")
    dealt = (vocabulary.select("word", "n", F.explode(halves).alias("half")).select("word", "n", "half.*").where("shorter > 0")
             .withColumn("letters", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
             .withColumn("list", F.concat_ws(":", "backwards", "shorter", F.substring("letters", F.lit(1), half))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > LIST_WORDS:
                rows = pa.Table.from_batches(held)
                keys = rows["list"]
                # The last list may go on in the next batch.
                whole = len(rows)
                while whole and keys[whole - 1] == keys[len(rows) - 1]:
                    whole -= 1
                if whole:
                    yield _near_in_lists(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield _near_in_lists(pa.Table.from_batches(held))

    partial = (dealt.repartition("list").sortWithinPartitions("list", "letters").select("word", "n", "shorter", "backwards", "list")
               .mapInArrow(scan, "word string, n bigint, n_near bigint, near string, near_n bigint"))
    alone = vocabulary.select("word", "n", F.lit(0).cast("bigint").alias("n_near"),
                              F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    return (partial.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def spelling_variants(documents: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Per word of the vocabulary: ``n``, ``n_near``, its ``form`` with ``form_n``, and the ``root`` that
    following the forms ends at, which is the word itself if it has no form.

    ``ratio`` is the least frequency of a form as a multiple of the word's own; it must exceed 1.
    """
    vocabulary = written(count_words(documents, text, min_letters).where(F.col("n") >= min_count), "vocabulary")
    chosen = F.col("near_n") >= ratio * F.col("n")
    words = written(near_words(vocabulary).select(
        "word", "n", "n_near", F.when(chosen, F.col("near")).alias("form"), F.when(chosen, F.col("near_n")).alias("form_n")), "word-forms")
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Frequencies grow by the ratio from form to form, which bounds the steps; each join doubles them.
    highest = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(highest / min_count, 1), ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return words.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
