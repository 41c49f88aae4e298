"""Quality rules: fixed limits on length and repetition, then a decision list learned from labels.

Words are runs of characters other than ASCII white space. A text fails the fixed limits with fewer
than 50 words, or when over half of its words lie in 3-word windows that occur twice or more. The
learned rules describe the texts labelled as poor by shares of symbols, capitals, repeated lines and
the like; a text that meets one of them is rejected.

Null and empty texts have no words and are rejected. Without labels of both kinds no rule is learned
and the fixed limits decide alone. Labels with a null key or value are ignored; where a key has
several labels, the poorest counts. Rows are judged one by one, repeated or not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.decision_lists import DecisionList, learn_decision_list
from locuslake.llm.udfs import per_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LABELLED = 100_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capital_words")
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
}


def text_counts(text: str) -> dict[str, int]:
    words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    repeated = bytearray(len(words))
    first: dict[tuple[bytes, ...], int] = {}
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        earlier = first.setdefault(window, start)
        if earlier != start:
            repeated[earlier:earlier + 3] = repeated[start:start + 3] = b"\1\1\1"
    seen: set[str] = set()
    lines = duplicates = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated.count(1),
        "n_lines": lines,
        "n_capital_words": sum(map(bytes.isupper, words)),
    }


def counts_column(text: str = "text") -> Column:
    return per_text(text_counts, f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")(F.col(text))


def with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.try_divide(F.col(part), F.col(whole)) for name, (part, whole) in FEATURES.items()})


def fails_limits() -> Column:
    """Whether the counts break the fixed limits on length and repetition."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def learn_quality_rules(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                        max_labelled: int = MAX_LABELLED) -> DecisionList:
    """Learn what sets the texts labelled 0 apart.

    At most ``max_labelled`` labelled texts, the first in the order of a hash of key and counts, are
    brought to the driver; each has a handful of numbers.
    """
    poorest = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    rows = (with_features(counts.where("n_words > 0").join(poorest, key))
            .orderBy(F.xxhash64(key, *COUNTS), *COUNTS).limit(max_labelled)
            .select("_label", *FEATURES).toPandas())
    values = {name: rows[name].to_numpy(float) for name in FEATURES}
    return learn_decision_list(values, np.asarray(rows["_label"] == 0, bool))


def quality_report(counts: DataFrame, rules: DecisionList) -> DataFrame:
    """``base_failed`` and ``kept`` beside the counts of each text."""
    judged = with_features(counts).withColumn("base_failed", fails_limits())
    return judged.withColumn("kept", ~(F.col("base_failed") | rules.expression())).drop(*FEATURES)


def keep_good_documents(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that pass the limits and the learned rules."""
    rules = learn_quality_rules(documents.select(F.col(key).alias("doc_id"), counts_column(text).alias("_c")).select("doc_id", "_c.*"),
                                labels.withColumnRenamed(key, "doc_id"))
    columns = documents.columns
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), counts_column(text).alias("_c"))
    return quality_report(packed.select("_row", "_c.*"), rules).where("kept").select("_row.*")
