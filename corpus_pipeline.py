"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, source_dir).  ``run`` writes what a
stage returns as Parquet in the shared checkpoint folder and reads it back as
the next stage's documents, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import decontamination, ngram_join, packing, quality_rules, span_dedup
from ladle.llm.tables import settle


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or their source's cutoffs."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave each shared passage in its first document only; drop documents that held nothing else."""
    cut = span_dedup.remove_repeated_passages(docs)
    fields = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(
        *[F.when(F.col("n_removed") > 0, fields[c]).otherwise(F.col(f"doc.{c}")).alias(c) if c in fields
          else F.col(f"doc.{c}") for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, edited copies included."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of source_dir."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, source_dir), name)
    return docs
