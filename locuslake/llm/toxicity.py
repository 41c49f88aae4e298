"""Toxicity grades by cumulative-link ordinal regression over sparse term features.

A text's score is the sum of the weights of the toxic-sounding terms in it. The chance that its grade
is at least k is logistic(score - threshold k): all thresholds share the weights and rise with k. The
expected severity is the sum of these chances.

Terms are runs of letters in lower case, and the first five letters of longer ones, which also catch
inflected and compound words. The features are all terms that occur in clearly more of the graded texts
above grade 0 than chance allows, however rare they are beside the commonest one; the ridge penalty keeps
the weights of doubtful ones small. A text without such terms, among them the null and the empty text,
has score 0. Grades with a null key or value are ignored; of several grades for a key the
highest counts. Without grades, or with one grade only, severity is 0 throughout. Rows are scored one
by one, repeated or not.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.storage import written
from locuslake.llm.udfs import per_text

TERM = regex.compile(r"\p{L}+")
STEM = 5
MAX_GRADED = 200_000
HELD_TERMS = 1 << 19
MIN_TEXTS = 3
MIN_EVIDENCE = 15.0
RIDGE = 1e-6


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_terms(text: str) -> set[str]:
    """The different terms of a text: its words, and the beginnings of longer ones with a star."""
    words = set(TERM.findall(text.lower()))
    return words | {f"{word[:STEM]}*" for word in words if len(word) > STEM}


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the terms and the rising thresholds of the grades 1, 2, ..."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def score(self, text: str) -> dict[str, float]:
        found = text_terms(text) & self.weights.keys() if self.weights else set()
        chances = _logistic(sum(self.weights[t] for t in sorted(found)) - np.asarray(self.thresholds))
        return {"severity": float(chances.sum()), "toxic": bool(len(chances) and chances[0] >= 0.5),
                "grade": int((chances >= 0.5).sum())}


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 300,
             memory: int = 10, tolerance: float = 1e-7) -> np.ndarray:
    """Lowest point of a smooth function that returns its value and gradient, by limited-memory BFGS steps.

    Ends when a step lowers the value by less than ``tolerance``."""
    place, (value, slope) = start, function(start)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=memory)
    for _ in range(steps):
        direction, shares = -slope, []
        for move, turn, scale in reversed(history):
            shares.append((move @ direction) / scale)
            direction = direction - shares[-1] * turn
        if history:
            move, turn, scale = history[-1]
            direction = direction * (scale / (turn @ turn))
        for (move, turn, scale), share in zip(history, reversed(shares)):
            direction = direction + (share - (turn @ direction) / scale) * move
        length = 1.0 if history else 1 / max(1e-12, float(np.abs(slope).max()))
        while True:
            following, (lower, next_slope) = place + length * direction, function(place + length * direction)
            if lower <= value + 1e-4 * length * (slope @ direction):
                break
            length /= 2
            if length < 1e-12:
                return place
        move, turn = following - place, next_slope - slope
        if move @ turn > 0:
            history.append((move, turn, float(move @ turn)))
        gain, place, value, slope = value - lower, following, lower, next_slope
        if gain < tolerance:
            break
    return place


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], grades: np.ndarray,
                        ridge: float = RIDGE) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds for 0/1 features given as (row, column) pairs.

    The likelihood is that of P(grade = k) = F(t[k+1] - score) - F(t[k] - score), with the thresholds
    written as a first value and positive gaps, so that they stay in order. The texts above grade 0
    have as much weight together as the others, so that rare grades are not missed.
    """
    weight = np.where(grades > 0, (grades == 0).sum() / max(1, (grades > 0).sum()), 1.0)
    weight /= weight.sum()
    count, size = shape
    top = int(grades.max())

    def thresholds_of(parameters: np.ndarray) -> np.ndarray:
        return parameters[size] + np.concatenate([[0.0], np.cumsum(np.exp(parameters[size + 1:]))])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:size]
        score = np.bincount(rows, weights[columns], count)
        # F at the borders of each row's grade: the chance to lie below the upper and the lower one.
        borders = np.concatenate([[-np.inf], thresholds_of(parameters), [np.inf]])
        upper = _logistic(borders[grades + 1] - score)
        lower = _logistic(borders[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance * weight, lower * (1 - lower) / chance * weight
        by_threshold = (np.bincount(np.maximum(grades, 1) - 1, np.where(grades > 0, low, 0), top)
                        - np.bincount(np.minimum(grades, top - 1), np.where(grades < top, up, 0), top))
        tail = np.cumsum(by_threshold[::-1])[::-1]
        by_weight = np.bincount(columns, (up - low)[rows], size) + ridge * weights
        return (float(ridge / 2 * weights @ weights - weight @ np.log(chance)),
                np.concatenate([by_weight, tail[:1], tail[1:] * np.exp(parameters[size + 1:])]))

    share = [np.clip((grades >= k).mean(), 1e-4, 1 - 1e-4) for k in range(1, top + 1)]
    start = np.maximum.accumulate([np.log((1 - s) / s) + 1e-2 * k for k, s in enumerate(share)])
    found = minimise(loss, np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-2))]))
    return found[:size], thresholds_of(found)


def count_terms(graded: DataFrame) -> DataFrame:
    """(term, hits, texts): in how many texts (_text, _grade) above grade 0 and in all a term occurs.

    Each task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: Counter[str] = Counter()
        texts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(texts.keys(), pa.string()), pa.array([hits[t] for t in texts], pa.int64()),
                                               pa.array(texts.values(), pa.int64())], ["term", "hits", "texts"])

        for batch in batches:
            for text, grade in zip(batch["_text"], batch["_grade"].to_pylist()):
                terms = text_terms(text.as_py())
                texts.update(terms)
                if grade > 0:
                    hits.update(terms)
                if len(texts) > HELD_TERMS:
                    yield counted()
                    hits.clear(), texts.clear()
        yield counted()

    counts = graded.select("_text", "_grade").mapInArrow(count, "term string, hits bigint, texts bigint")
    return counts.groupBy("term").agg(F.sum("hits").alias("hits"), F.sum("texts").alias("texts"))


def telling_terms(terms: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The terms that are more frequent above grade 0 than chance allows, by the G statistic."""
    total = toxic + clean

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    expected = F.col("texts") * toxic / total
    evidence = part(F.col("hits"), expected) + part(F.col("texts") - F.col("hits"), F.col("texts") - expected)
    return terms.where((F.col("texts") >= MIN_TEXTS) & (F.col("hits") > expected)).withColumn(
        "evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)


def terms_found(graded: DataFrame, terms: list[str]) -> DataFrame:
    """For each text (_row, _text) the places in the list of all terms that it holds, as 32-bit numbers."""
    numbers = {term: i for i, term in enumerate(terms)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sort(np.array([numbers[t] for t in text_terms(text.as_py()) & numbers.keys()], np.int32)).tobytes()
                     for text in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(found, pa.binary())], ["row", "numbers"])

    return graded.select("_row", "_text").mapInArrow(find, "row bigint, numbers binary")


def fit_severity(documents: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text",
                 grade: str = "toxic", max_graded: int = MAX_GRADED) -> OrdinalModel:
    """Fit the model on at most ``max_graded`` graded texts and all telling terms in them.

    The texts are the first in the order of a hash of their key. The list of them is small enough to be
    sent to every task, so no text is shuffled; only the telling terms in each reach the driver. Grades that
    only tell toxic from clean are refined by ``refine_grades``.
    """
    highest = (grades.where(F.col(key).isNotNull() & F.col(grade).isNotNull())
               .groupBy(F.col(key).alias("_key")).agg(F.max(grade).cast("int").alias("_grade"))
               .orderBy(F.xxhash64("_key"), "_key").limit(max_graded))
    # Near copies share most lines: of the texts with the same two lowest line hashes one counts,
    # or else the ordinary words of a text copied often would look toxic.
    texts = documents.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    lines = F.slice(F.array_sort(F.array_distinct(F.transform(F.split("_text", "\n"), lambda line: F.xxhash64(line)))), 1, 2)
    different = (texts.join(F.broadcast(highest), "_key").select("_key", "_grade", lines.alias("_lines"))
                 .groupBy("_lines").agg(F.max(F.struct("_grade", "_key")).alias("_one")))
    rows = written(different.select("_one.*").distinct().select(F.monotonically_increasing_id().alias("_row"), "_key", "_grade"), "graded-texts")
    seen = {r["_grade"]: r["count"] for r in rows.groupBy("_grade").count().collect()}
    if len(seen) < 2:
        return OrdinalModel({}, ())
    graded = texts.join(F.broadcast(rows), "_key")
    telling = telling_terms(count_terms(graded), sum(n for g, n in seen.items() if g > 0), seen.get(0, 0))
    terms = sorted(r["term"] for r in telling.select("term").collect())
    grade_of = rows.select("_row", "_grade").orderBy("_row").toPandas()
    # One row for each text: a repeated row has the same terms and counts once.
    found = dict(map(tuple, terms_found(graded, terms).collect()))
    held = [np.frombuffer(found.get(row, b""), np.int32) for row in grade_of["_row"]]
    lengths = np.array([len(h) for h in held])
    places, columns = np.repeat(np.arange(len(held)), lengths), np.concatenate(held).astype(np.intp)
    levels = np.searchsorted(sorted(seen), grade_of["_grade"].to_numpy())
    if levels.max() == 1:
        levels = refine_grades(levels, lengths)
    weights, thresholds = fit_cumulative_link(places, columns, (len(grade_of), len(terms)), levels)
    return OrdinalModel(dict(zip(terms, weights.tolist())), tuple(thresholds.tolist()))


def refine_grades(toxic: np.ndarray, n_telling: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from 0/1 labels: a toxic text with two or three different telling terms has
    grade 2, one with more has grade 3. Grades that no text has are closed up."""
    grades = np.where(toxic == 1, 1 + (n_telling >= 2) + (n_telling >= 4), 0)
    return np.searchsorted(np.unique(grades), grades)


def severity_report(documents: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, from a model that may have been fitted to toxic and clean labels only (severity then
    says how many telling terms come together): expected ``severity``, most likely ``grade`` and whether it is ``toxic``."""
    scored = per_text(model.score, "struct<severity: double, grade: int, toxic: boolean>")(F.col(text))
    return documents.select(F.col(key), scored.alias("_s")).select(key, "_s.*")
