"""Strings of bytes that occur more than once in a corpus, found with suffix arrays and removed.

Equal strings of ``LENGTH`` bytes must meet in one suffix array.  Each string is
dealt out by its anchor, the ``GRAM`` bytes in it with the smallest hash, which
equal strings share.  Neighbouring strings mostly have the same anchor and form a
run.  Runs whose anchor occurs once in the corpus hold nothing that repeats, and
equal runs are sorted once, with their number.  The other texts go to shards of
bounded size, where common prefixes of ``LENGTH`` or more show repeated strings.

Anchors with very many different runs, such as a notice in many documents, would
fill one shard.  Their strings are counted one by one over the whole cluster, by
hashes of 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.suffix_array import common_prefixes, suffix_array
from storepulse.llm.tasks import map_batches, ship_package
from storepulse.session import stored

LENGTH = 400
GRAM = 128
SHARD_BYTES = 1 << 18
# Anchors with more different runs than this are counted string by string.
CROWDED = 1000
_PIECE = 1 << 19
_PLACE_BITS = np.uint64(24)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of numbers."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    found = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    size = 8
    while size < GRAM:
        found = _mixed(found[:-size], found[size:])
        size *= 2
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces of bounded size: (bytes, and for each part its text, place in the text and length).

    Long texts are cut so that each string lies in one piece.
    """
    parts, size = [], 0
    for i, text in enumerate(texts):
        for place in range(0, len(text) - LENGTH + 1, _PIECE):
            part = text[place:place + _PIECE + LENGTH - 1]
            parts.append((part, i, place, len(part)))
            size += len(part)
            if size >= _PIECE:
                yield b"".join(p[0] for p in parts), *(np.array([p[k] for p in parts]) for k in (1, 2, 3))
                parts, size = [], 0
    if parts:
        yield b"".join(p[0] for p in parts), *(np.array([p[k] for p in parts]) for k in (1, 2, 3))


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first string's place, further strings, anchor, content) of each run, piece by piece.

    ``anchor`` hashes the anchor, ``content`` all bytes of the run.
    """
    for data, text, place, length in _pieces(texts):
        hashes = gram_hashes(data)
        marked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_smallest(marked, LENGTH - GRAM + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        begin = np.cumsum(length) - length
        strings = length - LENGTH + 1
        part = np.repeat(np.arange(len(length)), strings)
        at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings) + begin[part]
        anchor = anchors[at]
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])))
        last = np.append(first[1:], len(at)) - 1
        start, end, part, anchor = at[first], at[last] + LENGTH - GRAM, part[first], anchor[first]
        content = _mixed((at[last] - start).astype(np.uint64), hashes[end])
        content = _mixed(content, (anchor - start).astype(np.uint64))
        for step in range(0, 2 * LENGTH - 2 * GRAM, GRAM):
            content = _mixed(content, hashes[np.minimum(start + step, end)])
        yield (text[part], place[part] + start - begin[part], at[last] - start, hashes[anchor].view(np.int64),
               content.view(np.int64))


def _spans(places: np.ndarray) -> list[dict[str, int]]:
    """Sorted places as spans of neighbours."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(places[np.append(0, breaks + 1)],
                                                              places[np.append(breaks, len(places) - 1)])]


def repeated_places(texts: list[bytes], further: list[int], times: list[int]) -> list[np.ndarray]:
    """For each run the places of strings that occur again, in this run, in another, or as the run occurs ``times``."""
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    letters[begin + sizes - 1] = 1
    letters = np.append(letters, 0)
    order = suffix_array(letters)
    group = np.cumsum(common_prefixes(letters, order) < LENGTH)
    # Only these suffixes begin with a string of the run itself.
    strings = np.array(further) + 1
    owner = np.repeat(np.arange(len(texts)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    groups = np.empty(len(letters), np.int64)
    groups[order] = group
    own = groups[begin[owner] + at]
    repeated = np.bincount(own, np.array(times, float)[owner])[own] > 1
    bounds = np.cumsum(strings)[:-1]
    return [np.flatnonzero(r) for r in np.split(repeated, bounds)]


def _repeats_in_shards(segments: DataFrame, shards: int) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        # A document that occurs several times brings its runs each time.
        rows = list({(r["anchor"], r["content"]): r for r in table.to_pylist()}.values())
        found = repeated_places([r["bytes"] for r in rows], [r["further"] for r in rows], [r["times"] for r in rows])
        kept = [(r["anchor"], r["content"], _spans(p)) for r, p in zip(rows, found) if len(p)]
        return pa.table({"anchor": pa.array([k[0] for k in kept], pa.int64()),
                         "content": pa.array([k[1] for k in kept], pa.int64()),
                         "spans": pa.array([k[2] for k in kept], pa.list_(pa.struct(
                             [("first", pa.int32()), ("last", pa.int32())])))})

    return (segments.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
                    .applyInArrow(search, "anchor long, content long, spans array<struct<first:int,last:int>>"))


def _repeats_one_by_one(segments: DataFrame) -> DataFrame:
    """The same for crowded anchors: a row for each string, counted by its hash."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            for r in chunk.to_pylist():
                at = np.arange(r["further"] + 1)
                hashes = gram_hashes(r["bytes"])
                parts = [hashes[at + min(step, LENGTH - GRAM)] for step in range(0, LENGTH, GRAM)]
                one, other = _mixed(_mixed(parts[0], parts[1]), _mixed(parts[2], parts[3])), parts[3]
                for part in parts[:3]:
                    other = _mixed(part, other)
                size = len(at)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(np.full(size, r["anchor"])), "content": pa.array(np.full(size, r["content"])),
                    "times": pa.array(np.full(size, r["times"])), "at": pa.array(at.astype(np.int32)),
                    "one": pa.array(one.view(np.int64)), "other": pa.array(other.view(np.int64))})

    strings = stored(map_batches(segments.dropDuplicates(["anchor", "content"]), spread,
                                 "anchor long, content long, times long, at int, one long, other long"), "strings")
    repeated = strings.groupBy("one", "other").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    span = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return (strings.join(repeated, ["one", "other"], "left_semi").groupBy("anchor", "content")
                   .agg(F.collect_list(span).alias("spans")))


def repeated_strings(rows: DataFrame) -> DataFrame:
    """(a, b, spans of bytes) for the texts with strings that occur again; ``rows`` has (a, b, bytes), named by (a, b)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            for i in range(0, len(chunk), 1000):
                some = chunk.slice(i, 1000)
                for text, start, further, anchor, content in runs(some.column(2).to_pylist()):
                    names = some.select(["a", "b"]).take(pa.array(text))
                    yield pa.RecordBatch.from_pydict({
                        "a": names.column(0), "b": names.column(1), "start": pa.array(start.astype(np.int32)),
                        "further": pa.array(further.astype(np.int32)), "anchor": pa.array(anchor),
                        "content": pa.array(content)})

    found = stored(map_batches(rows.where(F.length("bytes") >= LENGTH), find,
                               "a long, b long, start int, further int, anchor long, content long"), "runs")
    different = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.max("further").alias("further"), F.min(F.struct("a", "b", "start")).alias("where"))
    different = stored(different, "runs")
    anchors = (different.groupBy("anchor").agg(F.sum("times").alias("total"), F.count(F.lit(1)).alias("runs"))
                        .where("total > 1").select("anchor", (F.col("runs") > CROWDED).alias("crowded")))
    needed = different.join(anchors, "anchor").select(
        "where.a", "where.b", F.struct("where.start", "further", "anchor", "content", "times", "crowded").alias("run"))

    kinds = pa.schema([("bytes", pa.binary()), *((c, pa.int64()) for c in ("start", "further", "anchor", "content", "times")),
                       ("crowded", pa.bool_())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches:
            for text, wanted in zip(chunk.column(0), chunk.column(1).to_pylist()):
                data = text.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"bytes": data[r["start"]:r["start"] + r["further"] + LENGTH], **r} for r in wanted], kinds)

    texts = rows.join(needed.groupBy("a", "b").agg(F.collect_list("run").alias("runs")), ["a", "b"]).select("bytes", "runs")
    segments = stored(map_batches(texts, extract, "bytes binary, start long, further long, anchor long, content long, "
                                                  "times long, crowded boolean"), "segments")
    ship_package(rows.sparkSession)
    size = segments.where("not crowded").agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    repeats = (_repeats_in_shards(segments.where("not crowded"), size // SHARD_BYTES + 1)
               .unionByName(_repeats_one_by_one(segments.where("crowded"))))
    span = F.struct((F.col("start") + F.col("span.first")).alias("start"),
                    (F.col("start") + F.col("span.last") + LENGTH).alias("stop"))
    return (found.join(stored(repeats, "repeats"), ["anchor", "content"])
                 .select("a", "b", "start", F.explode("spans").alias("span"))
                 .groupBy("a", "b").agg(F.collect_set(span).alias("spans")))


def cut(data: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """``data`` without the bytes in any span, and how many runs of bytes are gone."""
    kept, done, gone = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if start > done or not gone:
            kept.append(data[done:start])
            gone += 1
        done = max(done, stop)
    return b"".join([*kept, data[done:]]), gone


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_spans, kept) of every row: the text's UTF-8 bytes that no repeated string covers.

    Every occurrence of a string of ``LENGTH`` bytes that begins at two places or
    more goes, the first one too.  Null texts count as empty.  Rows that share a key,
    repeated rows too, are texts of their own.  An empty table gives no rows.
    """
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    # Rows with equal hashes have the same text, and so the same repeated strings.
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(name, data).alias("a"), F.xxhash64(data, name).alias("b"),
                       data.alias("bytes"))

    @F.arrow_udf("struct<kept: binary, spans: long>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [cut(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.binary()),
                                           pa.array([f[1] for f in found], pa.int64())], ["kept", "spans"])

    joined = rows.join(repeated_strings(rows.select("a", "b", "bytes")), ["a", "b"], "left")
    cleaned = joined.select("key", F.length("bytes").cast("long").alias("n_bytes"),
                            clean.asNondeterministic()("bytes", "spans").alias("clean"))
    return cleaned.select(F.col("key").alias(key), "n_bytes", F.col("clean.spans").alias("n_spans"), "clean.kept")
