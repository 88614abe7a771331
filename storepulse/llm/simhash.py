"""Near-duplicate documents by SimHash, with tables that miss no pair.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes.  Fingerprints are looked up in covering tables: every bit gets
a non-zero vector of ``distance + 1`` bits, and the table of a vector v keeps
the fingerprint bits whose vector has an odd product with v.  Any ``distance``
bits leave some v with an even product with all of them, so two fingerprints
that differ only there share a cell of that table.

Copies of a fingerprint count once.  Cells with many different fingerprints are
dealt out again by all but three sixths of the bits they still differ in, which
again misses no pair and leaves no more than 2 ** 15 fingerprints together.
Cells give links that connect what lies within the distance, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.rows import told_apart
from storepulse.llm.tasks import map_batches
from storepulse.operators.graph import connected_components
from storepulse.session import stored

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
BITS = 64
# Cells with more different fingerprints than this are dealt out again.
CELL = 2048
_HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, unsigned; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    total = max(1, len(words) - shingle_words + 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        some = np.fromiter(hashes, dtype=">u8", count=min(_HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row; the fingerprint is the long with the same bits."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in chunk.column(1)), np.uint64, len(chunk))
            yield pa.RecordBatch.from_pydict({"key": chunk.column(0), "fingerprint": pa.array(found.view(np.int64))})

    found = map_batches(source, compute, f"key {source.schema['key'].dataType.simpleString()}, fingerprint long")
    return found.withColumnRenamed("key", key)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """One mask for each table; any ``distance`` bits are missing from some mask."""
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def finer_masks(mask: int, distance: int = DISTANCE) -> list[int]:
    """Masks that add to ``mask`` and still leave out any ``distance`` of the bits it lacks."""
    left = [i for i in range(BITS) if not mask >> i & 1]
    parts = [left[i::2 * distance] for i in range(2 * distance)]
    return [mask | sum(1 << i for part in kept for i in part) for kept in combinations(parts, distance)]


def linked_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs within the distance that connect all values which such pairs connect."""
    left = values.copy()
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            # Unsigned, as the bits of a negative number's absolute value would be counted.
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= distance
            reached.extend(left[near])
            yield from zip(repeat(int(value)), left[near].tolist())
            left = left[~near]


def near_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(src, dst) links between different values of ``fingerprint`` that connect all within the distance."""
    masks = covering_masks(distance)
    value = F.col("fingerprint")
    cells = (distinct.select("fingerprint", F.posexplode(F.array(*(value.bitwiseAND(F.lit(_signed(m))) for m in masks)))
                             .alias("table", "cell")))
    shared = cells.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finer = F.array(*(F.array(*(F.lit(_signed(m)) for m in finer_masks(mask, distance))) for mask in masks))
    dealt = F.when(F.col("n") > CELL, F.transform(F.element_at(finer, F.col("table") + 1),
                                                  lambda m: value.bitwiseAND(m))).otherwise(F.array("cell"))
    groups = (cells.join(shared, ["table", "cell"])
                   .select("table", "cell", "fingerprint", F.posexplode(dealt).alias("part", "value"))
                   .groupBy("table", "cell", "part", "value").agg(F.collect_list("fingerprint").alias("members"))
                   .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            pairs = {pair for members in chunk.column(0)
                     for pair in linked_pairs(np.asarray(members.values, dtype=np.int64), distance)}
            yield pa.RecordBatch.from_pydict({"src": pa.array([a for a, _ in pairs], pa.int64()),
                                              "dst": pa.array([b for _, b in pairs], pa.int64())})

    return map_batches(groups, link, "src long, dst long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) of every row.

    ``component_id`` is the smallest key that links between fingerprints at
    ``distance`` or fewer differing bits reach, the row's own included.  Texts
    without words, null ones too, have the fingerprint 0 and link like any other.
    Rows that share a key are all returned; a null key names no component.  An
    empty table gives no rows.
    """
    marked = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "fingerprints")
    roots = connected_components(near_fingerprints(distinct, distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
                      .select("fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return (marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
                  .select(key, "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE,
                         row: Column | None = None) -> DataFrame:
    """``docs`` with one row of each component: of those with the smallest key, the first.  Rows without a key stay.

    ``row`` tells rows that share a key apart, as in ``rows.told_apart``.
    """
    rows, name = told_apart(docs, key, row, "near_duplicates")
    place = F.when(F.col(key).isNotNull(), F.col(name)).alias("place")
    found = near_duplicates(rows.select(place, F.col(text).alias("text")), "place", "text", shingle_words, distance)
    copies = found.where(F.col("place") != F.col("component_id")).select(F.col("place").alias(name))
    return rows.join(copies, name, "left_anti").select(docs.columns)
