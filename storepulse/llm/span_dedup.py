"""Passages that repeat across a corpus, removed sentence by sentence.

Texts are cut into sentences, and those of more than a dozen words into pieces.
A piece begins at the word with the smallest hash of any eight neighbours, so
equal passages get equal pieces wherever they stand in a sentence, except for
up to seven words at their ends.  From each piece a span reaches over the next
ones until it has at least three pieces and twenty words, and is hashed.  Any
repeated passage of fifty words inside one sentence holds such a span.

In scripts without spaces between words, each character with its marks stands
for a word when pieces are cut.  Two Chinese or Japanese characters, or four of
the other scripts, count as one of a span's twenty words.

Hashes that occur more than once are joined back to their spans.  Every piece in a
span that is not the first one with its hash is removed.  The first is the one with
the smallest document key, then row, then place.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.rows import told_apart, unused_name
from storepulse.llm.tasks import map_batches
from storepulse.session import discard, stored

SPAN_SENTENCES = 3
SPAN_WORDS = 20
PIECE_WORDS = 12
# Every so many neighbouring words of a long sentence hold the beginning of a piece.
WINDOW_WORDS = 8

# Ends of sentences: ASCII, full width, Arabic, Indic, Ethiopic, Tibetan, Burmese and Khmer.
_ENDS = ".!?\n\u3002\uff01\uff1f\uff0e\uff61\u061f\u06d4\u0964\u0965\u1362\u1367\u0f0d\u0f0e\u104a\u104b\u17d4\u17d5"
_SENTENCE = re.compile(f"[^{_ENDS}]*(?:[{_ENDS}]+\\s*|\\Z)")
# Kana and Chinese characters; Thai, Lao, Tibetan, Burmese and Khmer.
_EAST = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_SOUTH = "\u0e00-\u109f\u1780-\u17ff"
_MARKS = "".join(c for c in map(chr, (*range(0x0E00, 0x10A0), *range(0x1780, 0x1800), 0x3099, 0x309A,
                                      *range(0xFE00, 0xFE10))) if unicodedata.category(c)[0] == "M")
_UNSPACED = re.compile(f"[{_EAST}{_SOUTH}]")
_SOUTHERN = re.compile(f"[{_SOUTH}]")
# A letter after a Burmese or Khmer stacking sign belongs to the one before.
_WORD = re.compile(f"[{_EAST}{_SOUTH}](?:[{_MARKS}]|(?<=[\u1039\u17d2])[{_SOUTH}])*|[^\\s{_EAST}{_SOUTH}]+")


def length_in_words(words: list[str]) -> float:
    """How many words a piece counts for; a character of a script without spaces is a part of one."""
    if not _UNSPACED.search("".join(words)):
        return len(words)
    return sum(0.25 if _SOUTHERN.match(w) else 0.5 if _UNSPACED.match(w) else 1 for w in words)


def piece_starts(words: list[str]) -> list[int]:
    """Where the pieces of a long sentence begin: at its start and at the last smallest hash of each window."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, reversed(words)), np.uint64, len(words))
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW_WORDS).argmin(axis=1)
    return sorted({0, *(len(words) - 1 - smallest - np.arange(len(smallest))).tolist()})


def sentences(text: str, piece_words: int = PIECE_WORDS) -> Iterator[tuple[int, list[str]]]:
    """(place of the first word, lower-cased words) of each sentence, long ones in pieces."""
    spaced = not _UNSPACED.search(text)
    for found in _SENTENCE.finditer(text):
        words = found[0].lower().split() if spaced else _WORD.findall(found[0].lower())
        if 0 < len(words) <= piece_words:
            yield found.start(), words
        elif words:
            places = [w.start() for w in _WORD.finditer(text, found.start(), found.end())]
            starts = piece_starts(words)
            for i, end in zip(starts, starts[1:] + [len(words)]):
                yield places[i] if i else found.start(), words[i:end]


def span_hashes(text: str | None, least: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS
                ) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, sentences in each span), for the spans from the first sentences on."""
    found = [words for _, words in sentences(text or "")]
    if len(found) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    each = b"".join(xxhash.xxh64_digest(" ".join(words)) for words in found)
    ends = np.cumsum([length_in_words(words) for words in found] if _UNSPACED.search(text) else list(map(len, found)))
    begin = np.r_[0, ends[:-1]]
    stop = np.maximum(np.searchsorted(ends, begin + least_words) + 1, np.arange(len(found)) + least)
    stop = stop[stop <= len(found)]
    hashes = [xxhash.xxh64_intdigest(each[8 * i:8 * e]) for i, e in enumerate(stop.tolist())]
    return np.array(hashes, np.uint64).view(np.int64), stop - np.arange(len(stop))


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the sentences that (first, count) spans cover, and how many those are."""
    starts = [place for place, _ in sentences(text)] + [len(text)]
    gone = np.zeros(len(starts) - 1, bool)
    for first, count in spans:
        gone[first:first + count] = True
    starts[0] = 0
    return "".join(text[starts[i]:starts[i + 1]] for i in np.flatnonzero(~gone)), int(gone.sum())


def repeated_spans(rows: DataFrame, row: str, text: str = "text") -> DataFrame:
    """(key, spans of (first sentence, count)) to remove, for the rows that have any; ``key`` is the value of ``row``."""
    source = rows.select(F.col(row).alias("key"), F.col(text).cast("string").alias("text"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            for start in range(0, len(chunk), 500):
                some = chunk.slice(start, 500)
                found = [span_hashes(t.as_py()) for t in some.column(1)]
                sizes = [len(h) for h, _ in found]
                yield pa.RecordBatch.from_pydict({
                    "key": some.column(0).take(pa.array(np.repeat(np.arange(len(some)), sizes))),
                    "first": pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                    "count": pa.array(np.concatenate([c for _, c in found]).astype(np.int32)),
                    "hash": pa.array(np.concatenate([h for h, _ in found]))})

    kind = source.schema["key"].dataType.simpleString()
    spans = stored(map_batches(source, spread, f"key {kind}, first int, count int, hash long"), "spans")
    # Most spans occur once, so the first place is looked for among the others only.
    shared = spans.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    repeated = stored(spans.join(shared, "hash"), "spans")
    discard(spans)
    kept = repeated.groupBy("hash").agg(F.min(F.struct("key", "first")).alias("kept"))
    return (repeated.join(kept, "hash").where(F.struct("key", "first") != F.col("kept"))
                 .groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("spans")))


def remove_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          removed: str = "removed_sentences", row: Column | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of sentences cut in ``removed``.

    Null texts, and texts of rows without a key, stay as they are.  Rows that
    share a key are documents of their own; ``row`` tells them apart, as in
    ``rows.told_apart``.  A text may become empty; its row stays.
    """
    rows, name = told_apart(docs, key, row, "repeated_spans")

    @F.arrow_udf("struct<text: string, removed: int>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [(t, 0) if t is None or not s else cut(t, [(x["first"], x["count"]) for x in s])
               for t, s in zip((t.as_py() for t in texts), (s.as_py() for s in spans))]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()),
                                           pa.array([n for _, n in out], pa.int32())], ["text", "removed"])

    spans, cleaned = unused_name(rows, "_spans"), unused_name(rows, "_clean")
    found = repeated_spans(rows.where(F.col(key).isNotNull()), name, text).toDF(name, spans)
    joined = rows.join(found, name, "left")
    joined = joined.withColumn(cleaned, clean.asNondeterministic()(F.col(text).cast("string"), spans))
    return joined.select(*(F.col(f"{cleaned}.text").alias(c) if c == text else F.col(c) for c in docs.columns),
                         F.col(f"{cleaned}.removed").alias(removed))
