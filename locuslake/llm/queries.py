"""The language-model data jobs over a folder of Parquet tables: documents, pages, benchmark, labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm import (archives, decontamination, extraction, mixing, near_copies, near_duplicates, quality, sanitising,
                           token_counts, toxicity)
from locuslake.llm import repeated_text as repeated_text_operator
from locuslake.llm.storage import written
from locuslake.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.contamination_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 takes of each document."""
    return mixing.mixing_report(_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document for the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, tables, "documents"), vocabulary)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on each document."""
    documents = _table(spark, tables, "documents")
    counts = written(documents.select("doc_id", quality.counts_column().alias("c")).select("doc_id", "c.*"), "text-counts")
    rules = quality.learn_quality_rules(counts, _table(spark, tables, "labels"))
    return quality.quality_report(counts, rules).drop("n_lines", "n_capital_words")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of each document, from a model fitted to the labels."""
    documents = _table(spark, tables, "documents")
    return toxicity.severity_report(documents, toxicity.fit_severity(documents, _table(spark, tables, "labels")))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each web page."""
    return extraction.extract_pages(_table(spark, tables, "pages"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all web pages and reads the archives back: one row for each page's record."""
    path = scratch_path(spark, "archives")
    archives.write_archives(_table(spark, tables, "pages"), path)
    records = archives.read_archives(spark, path, payloads=False)

    def page(name: str) -> Column:
        return F.split_part(name, F.lit(":"), F.lit(3)).try_cast("bigint")

    # The archives were just written: damage means lost pages, which must not go unnoticed.
    page_id = F.when(F.col("problem").isNotNull(), F.raise_error(F.col("problem")).cast("bigint")).otherwise(page("record_id"))
    return records.select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of each document that lie in 100-byte strings found earlier in the corpus."""
    return repeated_text_operator.remove_repeats(_table(spark, tables, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    links = near_duplicates.link_documents(_table(spark, tables, "documents"), width=3, percent=90)
    return links.select("doc_id", "n_shingles", "component_id")


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles, and which one stays."""
    return near_copies.link_copies(_table(spark, tables, "documents"), width=4, percent=80)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data and of telling terms in each document."""
    found = sanitising.personal_spans(_table(spark, tables, "documents"))

    def listed(*spans: str) -> Column:
        return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in sanitising.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("base", "added").alias("spans"))
