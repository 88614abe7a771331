"""Quality rules for texts: fixed limits, then likeness to trusted text.

After limits on length and repetition, a text is judged by its words and pairs of
neighbouring words.  These n-grams are hashed into buckets, whose number grows with
the corpus, and two multinomial distributions are counted over the buckets: one
over the trusted documents, one over all.  A document's
score is the mean, over its n-grams, of the log of the ratio of the two, so it
doesn't depend on length.  Text that is common in the corpus but rare in trusted
documents scores low.  Every document is compared with the same fixed threshold.

Everything runs in Spark's own functions.  Texts are cut into words once; hashes,
not words, go through the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.rows import told_apart
from storepulse.session import stored

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# N-grams have 1, 2, 4 ... words, up to this many.
NGRAM_WORDS = 2
LEAST_BUCKETS = 1 << 16
# Ratios of so many buckets, under 100 MB, are sent to every executor; more are joined by a shuffle.
BROADCAST_BUCKETS = 1 << 21
# The same for the keys of trusted documents.
BROADCAST_KEYS = 1 << 21
# Occurrences added to both counts of a bucket, so that rare words weigh little.
SMOOTHING = 20.0
LEAST_SCORE = -0.1


def _step(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once.

    A plain projection may be merged into the next one, where a function that
    runs over an array would compute them again for every element.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _with_runs(df: DataFrame, name: str, length: int) -> DataFrame:
    """``df`` with the hashes of all runs of ``length`` words, a power of two, in column ``name``.

    Neighbours are hashed together, then neighbours of those, and so on.  Texts
    with fewer words have no run.
    """
    given = df.columns
    df = df.withColumn(name, F.col("hashes"))
    half = 1
    while half < length:
        shifted = F.slice(name, F.lit(half + 1), F.greatest(F.size(name) - half, F.lit(0)))
        df = _step(df, _joined=F.zip_with(name, shifted, lambda a, b: F.xxhash64(a, b)))
        df = df.select(*given, F.col("_joined").alias(name))
        half *= 2
    return df.withColumn(name, F.slice(name, F.lit(1), F.greatest(F.size(name) - (length - 1), F.lit(0))))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def _hashes(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, hashes, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row.

    ``hashes`` has one hash for each word.  ``n_repeat_words`` counts the words
    in windows of eight that occur more than once in the text.  A null text
    counts as empty.
    """
    source = F.coalesce(F.col(text).cast("string"), F.lit(""))
    df = _step(docs.select(F.col(key).alias("_key"), source.alias("_text")), _words=_words(F.col("_text")),
               _lines=F.filter(F.split("_text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0))
    df = df.select("_key", F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                   F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                   (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                   _hashes("_words").alias("hashes"))
    return _repeated_words(df).withColumnRenamed("_key", key)


def _repeated_words(df: DataFrame) -> DataFrame:
    df = _step(df, n_words=F.size("hashes").cast("long"))
    df = _with_runs(df, "_windows", WINDOW)
    # Most texts repeat nothing; only the others are sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = _step(df, _sorted=F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(
        h.alias("h"), i.alias("i"))))))
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.col("_sorted.h"))
    after = F.concat(F.slice("_sorted.h", F.lit(2), F.greatest(F.size("_sorted") - 1, F.lit(0))),
                     F.array(F.lit(None).cast("bigint")))
    df = _step(df, _around=F.when(F.col("_sorted").isNotNull(), F.arrays_zip(
        F.col("_sorted").alias("own"), before.alias("before"), after.alias("after"))))
    again = F.filter("_around", lambda x: x["own"].isNotNull() & (
        x["own"]["h"].eqNullSafe(x["before"]) | x["own"]["h"].eqNullSafe(x["after"])))
    places = F.sort_array(F.transform(again, lambda x: x["own"]["i"]))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
    covered = F.aggregate(places, none, lambda done, i: F.struct(
        (done["n"] + i + WINDOW - F.greatest(done["stop"], i)).alias("n"), (i + WINDOW).alias("stop")), lambda x: x["n"])
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
              .drop("_windows", "_sorted", "_around"))


def bucket_count(n_bytes: int) -> int:
    """Buckets for a corpus of so many bytes, a power of two.

    The number of different words in a corpus grows about with the square root of its length.
    """
    return max(LEAST_BUCKETS, 1 << math.ceil(math.log2(8 * math.sqrt(max(n_bytes, 1)))))


def _with_buckets(df: DataFrame, ngram_words: int, buckets: int) -> DataFrame:
    """A row for each n-gram of the texts in ``hashes``, and one for texts without any."""
    grams, length = df.withColumn("_grams", F.col("hashes")), 2
    while length <= ngram_words:
        grams = _with_runs(grams, "_runs", length)
        grams = grams.withColumn("_grams", F.concat("_grams", "_runs")).drop("_runs")
        length *= 2
    given = [c for c in grams.columns if c not in ("_grams", "hashes")]
    return (grams.select(*given, F.explode_outer("_grams").alias("_gram"))
                 .select(*given, F.pmod("_gram", F.lit(buckets)).cast("int").alias("bucket")))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                      ngram_words: int = NGRAM_WORDS) -> tuple[DataFrame, int]:
    """(bucket, ratio) and the number of buckets.

    A ratio is the log of a bucket's count in trusted documents over what its share
    in all would give.  ``trusted`` holds the keys of trusted documents.  The counts
    cover every document.
    """
    chosen = trusted.select(F.col(key).alias("_trusted")).where(F.col(key).isNotNull()).distinct()
    if chosen.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        chosen = F.broadcast(chosen)
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    buckets = bucket_count(source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0)
    df = source.join(chosen, F.col("_key") == F.col("_trusted"), "left")
    df = _step(df.select("_text", F.col("_trusted").isNotNull().cast("long").alias("target")), _words=_words(F.col("_text")))
    counts = (_with_buckets(df.select("target", _hashes("_words").alias("hashes")), ngram_words, buckets)
                .where("bucket is not null")
                .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("target").alias("target")))
    counts = stored(counts, "likelihood_ratios")
    raw, target = counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first()

    expected = F.col("raw") * F.lit(target / max(raw, 1))
    ratio = F.log((F.col("target") + SMOOTHING) / (expected + SMOOTHING))
    return counts.select("bucket", ratio.alias("ratio")), buckets


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  ngram_words: int = NGRAM_WORDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """The statistics of every row with ``base_failed``, ``score`` and ``kept``.

    A row fails the base rules with fewer than 20 words, or if more than 30 % of
    its words lie in repeated windows.  It is kept if it passes them and its
    score is at least ``least_score``.  Null and empty texts fail; without
    trusted documents all scores are 0.  Repeated rows are judged each on their
    own.
    """
    return _judge(docs, likelihood_ratios(docs, trusted, key, text, ngram_words), key, text, ngram_words, least_score)


def _judge(docs: DataFrame, model: tuple[DataFrame, int], key: str, text: str, ngram_words: int,
           least_score: float) -> DataFrame:
    ratios, buckets = model
    if buckets <= BROADCAST_BUCKETS:
        ratios = F.broadcast(ratios)
    found = text_statistics(docs, key, text).withColumn("_number", F.monotonically_increasing_id())
    given = [c for c in found.columns if c != "hashes"]
    scored = (_with_buckets(found, ngram_words, buckets)
                   .join(ratios, "bucket", "left").groupBy(*given).agg(F.avg("ratio").alias("score")).drop("_number"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
                  .withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= least_score)))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                     ngram_words: int = NGRAM_WORDS, least_score: float = LEAST_SCORE,
                     row: Column | None = None) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` doesn't keep; rows without a key stay.

    ``row`` tells rows that share a key apart, as in ``rows.told_apart``.
    """
    rows, name = told_apart(docs, key, row, "quality_rules")
    model = likelihood_ratios(rows, trusted, key, text, ngram_words)
    judged = _judge(rows.where(F.col(key).isNotNull()), model, name, text, ngram_words, least_score)
    return rows.join(judged.where("not kept").select(name), name, "left_anti").select(docs.columns)
