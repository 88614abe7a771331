"""Languages of texts, also within texts that mix them.

A word's script says which languages it can belong to.  Among these, its letter
trigrams give it a log-likelihood in each language.  A Viterbi pass over the
words of a text then finds the most likely sequence of languages, where each
switch costs a fixed penalty, so that a text falls into spans of one language.

All texts of a batch take each step of the pass together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tasks import map_batches
from storepulse.llm.tokens import byte_blocks

UNKNOWN = "und"
# Documents of each language that the trigrams are counted on, about.
TRAINING_DOCUMENTS = 1500
BUCKET_BITS = 16
SWITCH_PENALTY = 12.0
SMOOTHING = 0.5
# A language can be written in a script that has this share of its letters.
SCRIPT_SHARE = 0.01
BLOCK_BYTES = 1 << 20
PASS_BYTES = 32 << 20

# First code points of ranges of scripts; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x1100, "Hangul"), (0x1200, "other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Words(NamedTuple):
    """Letters of some texts with their trigrams' buckets, and the words they form."""

    buckets: np.ndarray
    starts: np.ndarray  # of words, in letters
    texts: np.ndarray  # of each word
    scripts: np.ndarray  # of each word

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.r_[self.starts, len(self.buckets)])


def read_words(texts: list[str]) -> Words:
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = (points[at - 1] * np.uint32(0x9E3779B1) ^ points[at] * np.uint32(0x85EBCA77)
             ^ points[at + 1] * np.uint32(0xC2B2AE3D))
    starts = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    firsts, names = zip(*SCRIPTS)
    numbers = np.array([SCRIPT_NAMES.index(n) for n in names])
    scripts = numbers[np.searchsorted(firsts, points[at[starts]], side="right") - 1]
    return Words((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS), starts,
                 np.searchsorted(ends, at[starts], side="right"), scripts)


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log-likelihood by bucket and language
    scripts: np.ndarray  # whether a script can be a language's

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.empty((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.trigrams[words.buckets], words.starts, axis=0)
        possible = self.scripts[words.scripts]
        possible |= ~possible.any(axis=1, keepdims=True)
        return np.where(possible, scores, np.float32(-1e6))


def best_languages(scores: np.ndarray, texts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on its text's best path; the words of a text stand together."""
    first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]]) if len(texts) else np.empty(0, np.int64)
    counts = np.diff(np.r_[first, len(texts)])
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")
    stayed = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    path = np.zeros(len(scores), np.int16)
    total = scores[first].astype(np.float64)
    last = total.copy()
    for step in range(1, longest):
        n = active[step]
        now, at = total[:n], first[:n] + step
        source[at] = now.argmax(axis=1)
        switched = now.max(axis=1, keepdims=True) - penalty
        stayed[at] = now >= switched
        total = np.maximum(now, switched) + scores[at]
        last[:n] = total
    state = last.argmax(axis=1) if len(last) else np.empty(0, np.int64)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at, now = first[:n] + step, state[:n]
        path[at] = now
        if step:
            state[:n] = np.where(stayed[at, now], now, source[at])
    return path


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about ``documents`` different texts of each language, spread evenly by a hash of the text.

    Copies count once.  Rows without a text or language teach nothing.
    """
    known = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    known = known.where("lang is not null and text is not null")
    different = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = different.groupBy("lang").agg((documents / F.count(F.lit(1))).alias("share"))
    rates = {r.lang: r.share for r in sizes.collect()}  # one row for each language
    if not rates:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    languages = sorted(rates)
    share = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = np.zeros((len(languages), (1 << BUCKET_BITS) + len(SCRIPT_NAMES)), np.int64)
        for chunk in batches:
            names = np.array([languages.index(x) for x in chunk.column(1).to_pylist()])
            for start, stop in byte_blocks(chunk.column(0), BLOCK_BYTES):
                words = read_words(chunk.column(0).slice(start, stop - start).to_pylist())
                of_word = names[start:stop][words.texts]
                np.add.at(trigrams, (np.repeat(of_word, words.lengths), words.buckets), 1)
                np.add.at(trigrams, (of_word, (1 << BUCKET_BITS) + words.scripts), words.lengths)
        language, bucket = np.nonzero(trigrams)
        yield pa.RecordBatch.from_pydict({"language": pa.array(language), "bucket": pa.array(bucket),
                                          "n": pa.array(trigrams[language, bucket])})

    counted = (map_batches(chosen, count, "language long, bucket long, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())  # a row for each bucket at most
    table = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_NAMES), len(languages)))
    table[counted["bucket"], counted["language"]] = counted["n"]
    trigrams, scripts = table[:1 << BUCKET_BITS] + SMOOTHING, table[1 << BUCKET_BITS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, spans) of every row.

    ``spans`` lists (lang, words, letters) in the order of the text.
    ``lang_pred`` is the language with the most letters, the first in alphabetical
    order of equals, and ``score`` its share of them.  A text that is null or has
    no letter is ``und`` with score 0, as is every text if the model knows no
    language.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** 16 numbers for each language
    span = pa.struct([("lang", pa.string()), ("words", pa.int64()), ("letters", pa.int64())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for begin, end in byte_blocks(whole.column(1), PASS_BYTES):
                chunk = whole.slice(begin, end - begin)
                scores, texts, lengths = [], [], []
                for start, stop in byte_blocks(chunk.column(1), BLOCK_BYTES):
                    words = read_words(chunk.column(1).slice(start, stop - start).to_pylist())
                    scores.append(known.word_scores(words))
                    texts.append(words.texts + start)
                    lengths.append(words.lengths)
                texts, lengths = np.concatenate(texts), np.concatenate(lengths)
                rows = np.zeros((len(chunk), len(known.languages)), np.int64)
                spans = [[] for _ in range(len(chunk))]
                if known.languages and len(texts):
                    path = best_languages(np.concatenate(scores), texts)
                    np.add.at(rows, (texts, path), lengths)
                    turn = np.flatnonzero(np.r_[True, (texts[1:] != texts[:-1]) | (path[1:] != path[:-1])])
                    for t, p, n, m in zip(texts[turn].tolist(), path[turn].tolist(),
                                          np.diff(np.r_[turn, len(texts)]).tolist(),
                                          np.add.reduceat(lengths, turn).tolist()):
                        spans[t].append({"lang": known.languages[p], "words": n, "letters": m})
                total = rows.sum(axis=1)
                best = rows.argmax(axis=1) if known.languages else total
                names = [known.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), total.tolist())]
                most = rows.max(axis=1) if known.languages else total
                yield pa.RecordBatch.from_pydict({"key": chunk.column(0), "lang_pred": pa.array(names, pa.string()),
                                                  "score": pa.array(most / np.maximum(total, 1)),
                                                  "spans": pa.array(spans, pa.list_(span))})

    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, identify, f"key {kind}, lang_pred string, score double, "
                                         "spans array<struct<lang: string, words: long, letters: long>>"
                       ).withColumnRenamed("key", key)
