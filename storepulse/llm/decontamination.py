"""Benchmark passages in training documents, found with suffix arrays.

The benchmark's words are numbered.  Each task takes its documents a few
megabytes at a time, sorts the suffixes that start a long enough run of numbered
words (no other suffix can hold a match), and looks up every suffix of every
benchmark item by binary search.  What it finds is joined into the longest
verbatim matches, each with its item and its place in the document.

Benchmark items are read in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.rows import unused_name
from storepulse.llm.tasks import ship_package
from storepulse.llm.tokens import byte_blocks

WINDOW = 10
# Words of benchmark items sent to the tasks at a time, about 100 MB.
BLOCK_WORDS = 2_000_000
SHARD_BYTES = 8 << 20

MATCH_TYPE = "struct<n_words: long, matches: array<struct<item: string, start: long, length: long>>>"

# Letters A-Z to lower case; other ASCII characters but digits and a-z end a word.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class Suffixes:
    """The suffixes of a block of benchmark items, each cut to the window's length.

    Rows of numbers are compared as strings of big-endian bytes; 0 ends a row.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        rows, owners, places, sizes = [], [], [], []
        for owner, (_, found) in enumerate(items):
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in found]
            for place in range(max(1, len(ids) - window + 1)):
                row = ids[place:place + window]
                rows.append(row + [0] * (window - len(row)))
                owners.append(owner)
                places.append(place)
                sizes.append(len(row))
        self.names = [name for name, _ in items]
        self.rows = np.array(rows, dtype=">u4").reshape(-1, window)
        self.owners, self.places, self.sizes = (np.array(x, dtype=np.int64) for x in (owners, places, sizes))
        self.shortest = min(sizes, default=window)

    def _strings(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``text``, benchmark suffixes) of every occurrence; 0 in ``text`` matches nothing."""
        stops = np.r_[np.flatnonzero(text == 0), len(text)]
        known = np.flatnonzero(text)
        run = stops[np.searchsorted(stops, known)] - known
        at, run = known[run >= self.shortest], run[run >= self.shortest]
        if not len(at) or not len(self.rows):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        columns = np.arange(self.window)
        suffixes = np.where(columns < run[:, None], text[np.minimum(at[:, None] + columns, len(text) - 1)], 0)
        suffixes = self._strings(suffixes)
        order = np.argsort(suffixes, kind="stable")
        suffixes, at = suffixes[order], at[order]
        # A shorter window is a prefix: its matches end before the prefix followed by the largest number.
        beyond = np.where(columns < self.sizes[:, None], self.rows, 0xFFFFFFFF)
        first = np.searchsorted(suffixes, self._strings(self.rows), side="left")
        count = np.searchsorted(suffixes, self._strings(beyond), side="right") - first
        which = np.repeat(np.arange(len(count)), count)
        return at[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(which))], which

    def matches(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Longest verbatim matches as (place, length, item)."""
        at, which = self.occurrences(text)
        owner, place, size = self.owners[which], self.places[which], self.sizes[which]
        order = np.lexsort((at, at - place, owner))
        at, owner, place, size = at[order], owner[order], place[order], size[order]
        if not len(at):
            return []
        joined = (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + 1) & (place[1:] == place[:-1] + 1)
        first = np.flatnonzero(np.r_[True, ~joined])
        last = np.r_[first[1:], len(at)] - 1
        return list(zip(at[first].tolist(), (at[last] + size[last] - at[first]).tolist(), owner[first].tolist()))


def _item_blocks(items: DataFrame, key: str, text: str, limit: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Distinct items with words, about ``limit`` words at a time."""
    block, size = [], 0
    rows = items.select(F.col(key).cast("string"), F.col(text).cast("string")).distinct()
    for name, content in rows.toLocalIterator():
        if found := words(content):
            block.append((name, found))
            size += len(found)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matcher(docs: DataFrame, block: list, window: int):
    shared = docs.sparkSession.sparkContext.broadcast(Suffixes(block, window))

    @F.arrow_udf(MATCH_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = shared.value
        for texts in batches:
            counts, found = [], []
            for first, last in byte_blocks(texts, SHARD_BYTES):
                numbers, starts = [], [0]
                for t in texts.slice(first, last - first):
                    numbers.extend(map(suffixes.number.get, some := words(t.as_py())))
                    numbers.append(None)
                    counts.append(len(some))
                    starts.append(len(numbers))
                shard = np.array([n or 0 for n in numbers], dtype=np.int64)
                rows = [[] for _ in range(last - first)]
                for place, length, item in suffixes.matches(shard):
                    row = int(np.searchsorted(starts, place, side="right")) - 1
                    rows[row].append({"item": suffixes.names[item], "start": place - starts[row], "length": length})
                found.extend(rows)
            kind = pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind))],
                                             ["n_words", "matches"])

    return find.asNondeterministic()  # else a later filter runs it a second time


def find_benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                           item_text: str = "text", window: int = WINDOW, output: str = "found",
                           block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``output``: (n_words, matches of (item, start, length)), places and lengths in words.

    A match is at least ``window`` words long, or a whole item of fewer words.
    Null texts have no words and no match; items without words match nothing;
    an item without a key matches under a null name; repeated items count once.
    """
    ship_package(docs.sparkSession)
    columns = []
    for i, block in enumerate(_item_blocks(items, item_key, item_text, block_words) if docs.columns else []):
        columns.append(f"{output}_{i}")
        docs = docs.withColumn(columns[-1], _matcher(docs, block, window)(F.col(text).cast("string")))
    if not columns:
        columns.append(f"{output}_0")
        docs = docs.withColumn(columns[-1], _matcher(docs, [], window)(F.col(text).cast("string")))
    merged = F.struct(F.col(f"{columns[0]}.n_words").alias("n_words"),
                      F.concat(*(F.col(f"{c}.matches") for c in columns)).alias("matches"))
    return docs.withColumn(output, merged).drop(*columns)


def covered_words(matches: Column) -> Column:
    """Number of words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"),
                                                                 (m["start"] + m["length"]).alias("stop"))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop"))
    return F.aggregate(spans, none, lambda done, m: F.struct(
        (done["n"] + F.greatest(F.lit(0).cast("long"), m["stop"] - F.greatest(done["stop"], m["start"]))).alias("n"),
        F.greatest(done["stop"], m["stop"]).alias("stop")), lambda done: done["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``."""
    found = unused_name(docs, "_found")
    marked = find_benchmark_matches(docs, items, output=found, **options)
    return marked.where(F.size(f"{found}.matches") == 0).drop(found)
