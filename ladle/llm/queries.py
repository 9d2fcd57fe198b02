"""The corpus operators applied to the standard tables with production parameters.

Each query is a function of (spark, source_dir) over ``source_dir``'s Parquet
tables ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import (decontamination, importance_sampling, lexical_search, ngram_join, packing, quality_classifier,
                       quality_rules, sharding, source_mixing, span_dedup, token_counts, token_files, warc)
from ladle.llm.tables import settle


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by the base rules and its language's and source's cutoffs."""
    docs = _table(spark, source_dir, "documents")
    rated = settle(quality_rules.measure(docs).select(
        F.struct("doc.doc_id", "doc.lang", "doc.source").alias("doc"), "m"), "quality-measures")
    judged = quality_rules.judge(rated, quality_rules.cutoffs(rated))
    return judged.select("doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                         "m.n_repeat_words", "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with later copies of shared passages cut out, and where those passages stay."""
    docs = _table(spark, source_dir, "documents")
    return span_dedup.remove_repeated_passages(docs).select("doc.doc_id", "text", "n_removed", "copied_from")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's tokens and flag those over the context length."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds a copy of, edited copies included."""
    found = decontamination.match_items(_table(spark, source_dir, "documents").select("doc_id", "text"),
                                        _table(spark, source_dir, "benchmark"))
    return found.select("doc.doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality by its nearest labelled neighbours."""
    docs = _table(spark, source_dir, "documents")
    return quality_classifier.score_documents(
        docs, quality_classifier.fit_neighbours(docs, _table(spark, source_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name every document's group of near duplicates by its smallest document."""
    rows = ngram_join.near_duplicates(_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), with_ids=False)


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to indexed shards and read every document back by key."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, source_dir, "documents")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and verify what a reader gets back."""
    pages = _table(spark, source_dir, "pages")
    back = warc.read_archives(warc.write_archives(warc.plan_records(pages)), with_data=False)
    key = pages.schema["page_id"].dataType
    return warc.payloads(back).withColumns(
        {"page_id": F.col("page_id").cast(key), "refers_to": F.col("refers_to").cast(key)}).drop("url")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents to eight shards of near equal bytes, tokens and rows."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(lexical_search.build_index(_table(spark, source_dir, "documents")),
                                 _table(spark, source_dir, "benchmark"))


def benchmark_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark and draw one in twenty."""
    return importance_sampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all sources to weights of 1, 2 and 3 in turn, and count what the mix takes of each document."""
    documents, mix = source_mixing.mix_sources(_table(spark, source_dir, "documents"))
    return source_mixing.words_taken(documents, mix).select("doc_id", "source", "size", "source_size", "target", "taken")
