"""The whole pipeline over made-up documents with one fault each."""

from __future__ import annotations

import random

import corpus_pipeline

HELPERS = ("_row", "_found", "_key", "_spans", "_clean", "group", "before")


def test_each_stage_removes_its_fault_and_keeps_other_columns(spark, tmp_path):
    """Columns named like the stages' helpers keep their values; clean documents stay as they are."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]

    def words(n):
        return " ".join(rng.choices(vocabulary, k=n))

    def text(sentences=12):
        return " ".join(words(12).capitalize() + "." for _ in range(sentences))

    passage, leak = text(6), words(30)
    clean = {i: text() for i in range(40)}
    docs = {**clean, 50: "too short", 51: clean[3], 52: text(6) + " " + passage, 53: passage + " " + text(6),
            54: text(6) + " " + leak + ". " + text(6)}
    rows = [(i, t, "en", "web", len(t), *(f"{c} {i}" for c in HELPERS)) for i, t in docs.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"{c} string" for c in HELPERS)
    lake = str(tmp_path)
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{lake}/documents.parquet")
    spark.createDataFrame([("item", leak)], "item_id string, text string").write.parquet(f"{lake}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{lake}/labels.parquet")

    left, kept = spark.read.parquet(f"{lake}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, lake), "stage")
        found = left.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in found for c in HELPERS)
        kept.append({r.doc_id: r.text for r in found})
    quality, copies, passages, benchmark = kept
    assert set(docs) - set(quality) == {50}
    assert set(quality) - set(copies) == {51}
    assert {i for i in passages if passages[i] != docs[i]} == {53} and passage not in passages[53]
    assert set(passages) - set(benchmark) == {54}
    packed = corpus_pipeline.run(spark, lake).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == set(benchmark)
