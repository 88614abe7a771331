"""Ready-made jobs: each takes (spark, lake_dir) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (compression_classifier, decontamination, language_id, packing, quality_rules,
                            resharding, simhash, span_dedup, suffix_dedup, token_store, url_rules)
from storepulse.session import new_work_dir


def _table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, lake_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_shards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, read them back, and give each document's place and checksum."""
    path = new_work_dir(spark, "token_shards")
    token_store.write_token_shards(_table(spark, lake_dir, "documents"), path)
    return token_store.read_token_shards(spark, path).select("doc_id", "start", "n_tokens",
                                                             F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, lake_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = _table(spark, lake_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_matches(docs, _table(spark, lake_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct(F.col("found.matches.item"))))
    n_hit = decontamination.covered_words(F.col("found.matches"))
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document or line already has."""
    docs = _table(spark, lake_dir, "documents")
    return span_dedup.remove_repeated_spans(docs).select("doc_id", "removed_sentences", "text")


def trusted_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys of the documents that were labelled good and harmless."""
    return _table(spark, lake_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    found = quality_rules.judge_quality(_table(spark, lake_dir, "documents"), trusted_documents(spark, lake_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "score")


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether the URL rules allow each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, lake_dir, "pages").select("page_id", "url"), rules).drop("url")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The language of each document; a third of them are held out from training."""
    docs = _table(spark, lake_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(3) != 1))
    return language_id.identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred",
                                                              "score", "spans")


def document_quality_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How likely each document would be labelled good; a fifth of the labels are held out from training."""
    docs = _table(spark, lake_dir, "documents")
    model = compression_classifier.fit_compression(docs, _table(spark, lake_dir, "labels").where(_fold(5) != 0))
    scored = compression_classifier.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def resharded_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store all documents in 32 shards, go over to 40, read them back, and give each one's place."""
    docs = _table(spark, lake_dir, "documents")
    old, new = new_work_dir(spark, "shards"), new_work_dir(spark, "shards")
    resharding.write_shards(docs, old, 32)
    resharding.reshard(spark, old, new, 40, docs.schema)
    shards = resharding.read_shards(spark, new, docs.schema)
    return shards.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_strings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How much of each document lies in long strings that the corpus holds more than once, and a hash of the rest."""
    found = suffix_dedup.remove_repeated_strings(_table(spark, lake_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
