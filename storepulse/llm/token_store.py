"""Token ids in grammar-compressed shards.

Documents are put in key order, tokenized and written in blocks of about a
million ids.  Each block is compressed by pairing: the most frequent pairs of
neighbouring ids become new symbols, again and again, until no pair is frequent.
A block stores its rules, how many ids each symbol stands for, and what remains
of the text, so that a document, or any range of ids, is decoded without the
rest of the block.

Blocks are rows of a Parquet folder: Spark commits them as a whole, a lost task
writes its part again, and any store that Spark reads will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.tasks import map_batches
from storepulse.llm.tokens import END_ID, byte_blocks, ragged_take, shared_encoder, tokenizer_path

# New symbols are numbered from here, above the ids of any vocabulary.
FIRST_RULE = 1 << 20
# A pair must occur this often in a block to become a symbol.
FREQUENT = 24
BLOCK_TEXT_BYTES = 3 << 20
_BUCKET_BITS = 20


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, expansion lengths, symbols) of a block of ids.

    Rule i says which two symbols ``FIRST_RULE + i`` stands for.  Pairs are
    counted in hashed buckets, of which one pair each becomes a rule, and the
    threshold falls from round to round as in pairing one at a time.  ``END_ID``
    is never paired, so a document's symbols are its own.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths, count = [np.empty((0, 2), np.uint32)], [np.empty(0, np.uint32)], 0
    # Where a frequent pair may start.  A pair that is rare stays rare, so only
    # the surroundings of new symbols are added.
    at = np.flatnonzero((symbols[:-1] != END_ID) & (symbols[1:] != END_ID))
    while len(at):
        a, b = symbols[at], symbols[at + 1]
        bucket = ((a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)) >> np.uint32(32 - _BUCKET_BITS)).astype(np.int64)
        seen = np.bincount(bucket, minlength=1 << _BUCKET_BITS)
        top = int(seen.max())
        if top < FREQUENT:
            break
        times = seen[bucket]
        least = max(FREQUENT, top // 8)
        waiting = at[np.flatnonzero((times >= FREQUENT) & (times < least))]
        frequent = np.flatnonzero(times >= least)
        at, a, b, bucket = at[frequent], a[frequent], b[frequent], bucket[frequent]
        owner = np.zeros(1 << _BUCKET_BITS, np.int64)
        owner[bucket] = np.arange(len(at))
        own = owner[bucket]
        same = (a == a[own]) & (b == b[own])
        # Pairs that share a bucket with another one wait for the next round.
        waiting = np.concatenate([waiting, at[~same]])
        at, bucket = at[same], bucket[same]
        # Of pairs that overlap, every other one is replaced.
        order = np.arange(len(at))
        fresh = np.r_[True, np.diff(at) > 1]
        every_other = (order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0
        waiting = np.concatenate([waiting, at[~every_other]])
        at, bucket = at[every_other], bucket[every_other]
        used = np.bincount(bucket, minlength=1 << _BUCKET_BITS) >= FREQUENT // 4
        at, bucket = at[used[bucket]], bucket[used[bucket]]
        chosen = np.flatnonzero(used)
        if not len(chosen):
            break
        pairs = np.stack([a[owner[chosen]], b[owner[chosen]]], axis=1)
        rules.append(pairs)
        lengths.append(symbol_lengths(pairs.ravel(), np.concatenate(lengths)).reshape(-1, 2).sum(axis=1)
                       .astype(np.uint32))
        number = np.zeros(1 << _BUCKET_BITS, np.uint32)
        number[chosen] = FIRST_RULE + count + np.arange(len(chosen))
        count += len(chosen)
        kept, near = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        kept[at + 1] = False
        near[waiting] = near[at] = True
        near[np.maximum(at - 1, 0)] = near[np.maximum(at - 2, 0)] = True
        symbols[at] = number[bucket]
        kept = np.flatnonzero(kept)
        symbols, near = symbols[kept], near[kept]
        at = np.flatnonzero(near[:-1] & (symbols[:-1] != END_ID) & (symbols[1:] != END_ID))
    return np.concatenate(rules), np.concatenate(lengths), symbols


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(len(symbols), np.int64)
    new = symbols >= FIRST_RULE
    out[new] = lengths[symbols[new] - FIRST_RULE]
    return out


def _expansions(rules: np.ndarray) -> np.ndarray:
    """The ids of all rules, one rule after the other."""
    flat = rules.ravel()
    while (new := flat >= FIRST_RULE).any():
        sizes = np.where(new, 2, 1)
        first = np.cumsum(sizes) - sizes
        out = np.repeat(flat, sizes)
        pairs = rules[flat[new] - FIRST_RULE]
        out[first[new]], out[first[new] + 1] = pairs[:, 0], pairs[:, 1]
        flat = out
    return flat


def decompress(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0,
               stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; symbols outside that range aren't expanded."""
    sizes = symbol_lengths(symbols, lengths)
    skipped = 0
    if start or stop is not None:
        ends = np.cumsum(sizes)
        stop = int(ends[-1]) if stop is None else stop
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        symbols, skipped = symbols[first:last], int(ends[first] - sizes[first]) if first < len(ends) else start
        sizes = sizes[first:last]
    flat = _expansions(rules)
    rule_starts = np.cumsum(lengths.astype(np.int64)) - lengths
    starts = len(flat) + np.arange(len(symbols))
    new = symbols >= FIRST_RULE
    starts[new] = rule_starts[symbols[new] - FIRST_RULE]
    ids = ragged_take(np.concatenate([flat, symbols]), starts, sizes)
    return ids[start - skipped:None if stop is None else stop - skipped]


def write_token_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                       tokenizer: str | None = None) -> None:
    """Write the ids of every text to ``path``, in ascending order of ``key``.

    A null or empty text is the end id alone; other columns are ignored; rows
    with equal keys are all written, in any order; an empty table writes a
    folder without blocks.
    """
    vocabulary = tokenizer_path(tokenizer)
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = shared_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for chunk in batches:
            for first, last in byte_blocks(chunk.column(1), BLOCK_TEXT_BYTES):
                ids, counts = encoder.encode(chunk.column(1).slice(first, last - first))
                rules, lengths, symbols = compress(ids)
                keys = chunk.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "start": pa.array([start], pa.int64()),
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    "doc_tokens": pa.array([counts.tolist()], pa.list_(pa.int64())),
                    **{name: pa.array([x.astype("<u4").tobytes()], pa.binary())
                       for name, x in (("rules", rules), ("rule_lengths", lengths), ("symbols", symbols))}})
                start += len(ids)

    in_order = source.repartitionByRange("key").sortWithinPartitions("key")
    blocks = map_batches(in_order, encode, f"shard int, start long, n_tokens long, keys array<{kind}>, "
                                           "doc_tokens array<long>, rules binary, rule_lengths binary, symbols binary")
    blocks.write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in the shards of ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers, the end id included.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    # One row for each shard, as many as the tasks that wrote them.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            for i in range(len(chunk)):
                row = {name: chunk.column(name)[i] for name in chunk.schema.names}
                rules, lengths, symbols = (np.frombuffer(row[c].as_buffer(), "<u4")
                                           for c in ("rules", "rule_lengths", "symbols"))
                ids = decompress(rules.reshape(-1, 2), lengths, symbols)
                counts = np.asarray(row["doc_tokens"].values, dtype=np.int64)
                ends = np.cumsum(counts)
                offsets = pa.array(np.r_[0, ends] * 4, pa.int32())
                data = pa.Array.from_buffers(pa.binary(), len(counts),
                                             [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_pydict({
                    "key": row["keys"].values, "shard": pa.array([row["shard"].as_py()] * len(counts), pa.int32()),
                    "start": pa.array(row["start"].as_py() + ends - counts), "n_tokens": pa.array(counts), "ids": data})

    documents = map_batches(blocks, decode, f"key {kind}, shard int, start long, n_tokens long, ids binary")
    return (documents.join(before, "shard")
                     .select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
