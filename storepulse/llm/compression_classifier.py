"""Text quality by compression.

Two zstandard dictionaries are built, from texts labelled good and bad.  A text
that resembles the good ones compresses better with the good dictionary.  The
difference of the two sizes, over the text's length, is turned into the
probability of a good label by a logistic curve, fitted on labelled texts that
the dictionaries haven't seen.

Texts are compressed in blocks of a few kilobytes, since within a long block a
text's own beginning replaces the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tasks import map_batches

# Labelled texts of each class that are read for training, at most.
TRAINING_TEXTS = 2500
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 2 << 10
LEVEL = 1


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """How many bytes of each byte of ``text`` the good dictionary saves over the bad one."""
    data = text.encode() if text else b""
    with_good, with_bad = _compressor(good), _compressor(bad)
    saved = sum(len(with_bad.compress(b)) - len(with_good.compress(b)) for b in _blocks(data))
    return saved / max(1, len(data))


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the passages most typical of ``texts``, or the texts themselves if they all fit into one."""
    samples = [b for t in texts for b in _blocks(t.encode())]
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"\n".join(samples)
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull towards zero."""
    scale = max(float(np.abs(x).max(initial=0)), 1e-9)
    design, beta = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        beta += np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(beta[0] / scale), float(beta[1])


def fit_compression(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", texts: int = TRAINING_TEXTS) -> CompressionModel | None:
    """Learn from up to ``texts`` whole texts of each label, 1 or 0, chosen by a hash of their key.

    The curve is fitted on each half of the texts with dictionaries of the other half,
    weighted by how common the labels are; the model's dictionaries are made of all.
    None if a label has fewer than two texts.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_key is not null")
    counts = {r[0]: r[1] for r in known.where("_label in (0, 1)").groupBy("_label").count().collect()}
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("_label") == value).orderBy(F.xxhash64("_key"), "_key").limit(texts)
        chosen = some if chosen is None else chosen.unionByName(some)
    contents = docs.select(F.col(key).alias("_doc"), F.col(text).cast("string").alias("_text"))
    rows = (contents.join(F.broadcast(chosen), F.col("_doc") == F.col("_key"))
                .select("_label", "_text").where("_text != ''").orderBy(F.xxhash64("_key"), "_key", "_text")
                .collect())  # bounded by ``texts``
    by_label = [[content for label, content in rows if label == value] for value in (0, 1)]
    if min(map(len, by_label)) < 2:
        return None
    held = []
    for half in (0, 1):
        bad, good = (_dictionary(contents[half::2]) for contents in by_label)
        held += [(size_difference(content, good, bad), label, counts[label] / len(contents))
                 for label, contents in enumerate(by_label) for content in contents[1 - half::2]]
    x, y, weight = np.array(held, float).T
    bad, good = map(_dictionary, by_label)
    return CompressionModel(good, bad, *_logistic(x, y, weight * len(y) / weight.sum()))


def score_quality(docs: DataFrame, model: CompressionModel | None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, score) of every row: the probability of a good label.

    Null and empty texts compress alike with both dictionaries and get the score
    of a difference of zero.  Without a model every score is 0.5.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            scores = np.full(len(chunk), 0.5)
            if model:
                x = np.fromiter((size_difference(t.as_py(), model.good, model.bad) for t in chunk.column(1)), float)
                scores = 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_pydict({"key": chunk.column(0), "score": pa.array(scores)})

    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, score, f"key {kind}, score double").withColumnRenamed("key", key)
