"""Harmonic packing of tokenized documents into fixed-length training sequences.

A document is cut into full sequences, then into halves, quarters and so on of a
sequence, and a short tail.  A piece whose length lies in (C / (k + 1), C / k],
for sequences of C tokens, belongs to class k, and a sequence of class k takes
exactly k pieces.  Only tails leave a gap, of a few tokens.  Every task fills the
sequences of its own documents, so nothing is shuffled and no task needs more
than one open sequence for each class.

What is open when a task ends is laid end to end and cut at powers of two, so
that these last sequences need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tasks import map_batches
from storepulse.llm.tokens import byte_blocks, shared_encoder, tokenizer_path

SEQUENCE_TOKENS = 1024
# Remainders are halved down to this length; what is left is a tail.
SHORTEST_HALVING = 64


class Piece(NamedTuple):
    key: object
    start: int
    ids: bytes  # little-endian uint32
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def split(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS, shortest: int = SHORTEST_HALVING) -> list[int]:
    """Lengths of the pieces of a document with that many tokens, longest first."""
    lengths = [capacity] * (tokens // capacity)
    rest, half = tokens % capacity, capacity // 2
    while half >= shortest:
        if rest >= half:
            lengths.append(half)
            rest -= half
        half //= 2
    return lengths + [rest] * (rest > 0)


class SequenceFiller:
    """The open sequences of one task: one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[Piece]] = {}

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for p in pieces:
            yield p.key, p.start, p.length, p.doc_tokens, self.next_id, offset, p.ids
            offset += p.length
        self.next_id += 1

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Place a piece; gives the rows of the sequence that it completes."""
        per_sequence = self.capacity // piece.length
        waiting = self.open.setdefault(per_sequence, [])
        waiting.append(piece)
        if len(waiting) == per_sequence:
            del self.open[per_sequence]
            yield from self._close(waiting)

    def finish(self) -> Iterator[tuple]:
        """Rows of sequences without padding for all pieces that still wait."""
        waiting = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(p.length for p in waiting)
        waiting.reverse()
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= size
            pieces = []
            while size:
                piece = waiting.pop()
                if piece.length > size:
                    piece, rest = piece.split(size)
                    waiting.append(rest)
                pieces.append(piece)
                size -= piece.length
            yield from self._close(pieces)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                   tokenizer: str | None = None) -> DataFrame:
    """One row per piece: (key, start, length, doc_tokens, sequence_id, offset, ids).

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` holds the piece's ids as little-endian 32-bit integers.
    ``capacity`` is a power of two.  A sequence shorter than ``capacity`` is to
    be padded to it unless its length is a power of two.

    A null or empty text is the end id alone.  Equal rows are packed each on
    their own; columns besides ``key`` and ``text`` are ignored; an empty table
    gives no rows.
    """
    path = tokenizer_path(tokenizer)
    source = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    kind = source.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {', '.join(f'{c} long' for c in numbers)}, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        arrow = None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for chunk in batches:
            arrow = arrow or pa.schema([chunk.schema.field(0), *(pa.field(c, pa.int64()) for c in numbers),
                                        pa.field("ids", pa.binary())])
            for first, last in byte_blocks(chunk.column(1)):
                ids, counts = encoder.encode(chunk.column(1).slice(first, last - first))
                data, at, rows = memoryview(ids.astype("<u4", copy=False)).cast("B"), 0, []
                for k, n in zip(chunk.column(0).slice(first, last - first).to_pylist(), counts.tolist()):
                    start = 0
                    for size in piece_lengths(n, capacity):
                        piece = Piece(k, start, bytes(data[4 * (at + start):4 * (at + start + size)]), n)
                        rows.extend(filler.add(piece))
                        start += size
                    at += n
                if rows:
                    yield batch(rows)
        if rows := list(filler.finish()):
            yield batch(rows)

    return map_batches(source, pack, schema)
