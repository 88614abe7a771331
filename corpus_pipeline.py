"""From raw documents to packed training sequences.

Each stage takes (spark, docs, lake_dir) and returns a DataFrame, which is
written as Parquet and read again for the next stage.  All but the last return
the columns of ``documents``.  As each stage reads its documents from files, their
places there tell rows apart, and no stage has to store them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import decontamination, packing, quality_rules, simhash, span_dedup
from storepulse.llm.queries import trusted_documents
from storepulse.llm.rows import place_in_files
from storepulse.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_low_quality(docs, trusted_documents(spark, lake_dir), row=place_in_files())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, row=place_in_files())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters of shortened texts again."""
    cleaned = span_dedup.remove_repeated_spans(docs, row=place_in_files())
    n_chars = F.when(F.col("removed_sentences") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{lake_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``lake_dir``: one row for each packed piece, with its token ids."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, lake_dir), name.replace(" ", "_"))
    return docs
