"""Keeping a corpus in shards of equal size, and changing their number with little rewriting.

A corpus is a folder with Parquet files and a small layout table, which says to
which shard each file belongs.  Rows are dealt by a hash of their text into
groups, so equal texts stay together.  Each file holds whole groups.

To change the number of shards, the present sizes of the groups, a bounded number
of them, go to the driver.  It finds the transfers that move the fewest bytes and
the groups that make them up.  Only files with a moving group are written again;
the new layout refers to all others where they are.

The transfers are a minimum-cost flow from old shards to new ones, in which a
byte costs nothing where it stays and one unit anywhere else.  With these costs
each shard keeps what it has room for, and any way to deal out the rest costs
the same, so the flow is read off directly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from storepulse.llm.rows import unused_name
from storepulse.session import stored

OVERHEAD_BYTES = 16
GROUPS = 1 << 15
# A file holds about this many bytes of text, or this part of a shard if that is less.
FILE_BYTES = 128 << 20
FILES_PER_SHARD = 8
# Shards whose sizes differ by less than this part of their mean are not evened out further.
TOLERANCE = 0.01

LAYOUT = "file string, shard int, before long, rows long"


class Block(NamedTuple):
    """The rows of one group in one file."""

    group: int
    shard: int
    file: str
    size: int


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to move from each old shard to each other one, fewest in all.

    Shard i keeps its number; a list that is shorter than the other stands for
    shards that start, or end, empty.
    """
    count = max(len(sizes), len(capacities))
    over = [(sizes[i] if i < len(sizes) else 0) - (capacities[i] if i < len(capacities) else 0) for i in range(count)]
    givers, takers = [[i, x] for i, x in enumerate(over) if x > 0], [[i, -x] for i, x in enumerate(over) if x < 0]
    moved: dict[tuple[int, int], int] = {}
    while givers and takers:
        amount = min(givers[-1][1], takers[-1][1])
        moved[givers[-1][0], takers[-1][0]] = amount
        for side in (givers, takers):
            side[-1][1] -= amount
            if not side[-1][1]:
                side.pop()
    return moved


def place_groups(blocks: Iterable[Block], shards: int) -> dict[int, int]:
    """The new shard of each group.

    A group that lies in several shards counts as lying where most of it is.
    Transfers are filled file by file, so that few files change.  As groups don't
    fill them to the byte, the fullest shard then gives to the emptiest for as long
    as that brings them closer and they differ noticeably.
    """
    parts: dict[int, Counter] = defaultdict(Counter)
    files: dict[tuple[int, int], str] = {}
    for block in blocks:
        parts[block.group][block.shard] += block.size
        files[block.group, block.shard] = max(block.file, files.get((block.group, block.shard), ""))
    size = {group: part.total() for group, part in parts.items()}
    held: dict[int, list[int]] = defaultdict(list)
    home = {group: min(part, key=lambda i: (-part[i], i)) for group, part in parts.items()}
    for group in sorted(home, key=lambda g: (files[g, home[g]], g)):
        held[home[group]].append(group)

    total, old_shards = sum(size.values()), max(held, default=-1) + 1
    capacities = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    before = [sum(size[g] for g in held[i]) for i in range(old_shards)]
    for (source, target), amount in cheapest_transfers(before, capacities).items():
        stay = []
        for group in held[source]:
            if size[group] <= amount:
                held[target].append(group)
                amount -= size[group]
            else:
                stay.append(group)
        held[source] = stay

    sizes = [sum(size[g] for g in held[i]) for i in range(shards)]
    for source in range(shards, old_shards):  # shards that close give all they have
        for group in sorted(held.pop(source), key=lambda g: (-size[g], g)):
            target = min(range(shards), key=sizes.__getitem__)
            held[target].append(group)
            sizes[target] += size[group]
    while True:
        full, empty = max(range(shards), key=sizes.__getitem__), min(range(shards), key=sizes.__getitem__)
        gap = sizes[full] - sizes[empty]
        fitting = [g for g in held[full] if 0 < size[g] < gap] if gap * shards > TOLERANCE * total else []
        if not fitting:
            return {g: i for i in range(shards) for g in held[i]}
        group = min(fitting, key=lambda g: abs(2 * size[g] - gap))
        held[full].remove(group)
        held[empty].append(group)
        sizes[full] -= size[group]
        sizes[empty] += size[group]


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + OVERHEAD_BYTES


def _hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _group(text_hash: Column, key: Column, divided: list[int]) -> Column:
    return F.pmod(F.when(text_hash.isin(divided), F.xxhash64(key)).otherwise(text_hash), F.lit(GROUPS)).cast("int")


def _measure(docs: DataFrame, shard: Column, file: Column, shards: int, key: str,
             text: str) -> tuple[list[Block], list[int]]:
    """The blocks of ``docs``, and the hashes of texts whose copies exceed a new shard and are dealt by key."""
    facts = stored(docs.select(F.col(key).alias("key"), _hash(text).alias("hash"), _size(text).alias("size"),
                               shard.alias("shard"), file.alias("file")), "shard_sizes")
    total = facts.agg(F.sum("size")).first()[0] or 0
    # Fewer than there are shards.
    divided = [r.hash for r in facts.groupBy("hash").agg(F.sum("size").alias("size"))
                                    .where(F.col("size") > total / shards).select("hash").collect()]
    blocks = (facts.groupBy(_group(F.col("hash"), F.col("key"), divided).alias("group"), "shard", "file")
                   .agg(F.sum("size").alias("size")).collect())
    return [Block(*row) for row in blocks], divided


def _write_files(docs: DataFrame, schema: StructType, path: str, blocks: list[Block], placed: dict[int, int],
                 divided: list[int], file_bytes: int, key: str, text: str) -> list[tuple[str, int, int]]:
    """Write ``docs`` as files of whole groups, and return (file, shard, rows) of each."""
    sizes, written, places = Counter(), Counter(), []
    for block in blocks:
        sizes[block.group] += block.size
    for group, size in sorted(sizes.items()):
        places.append((group, placed[group], written[placed[group]] // file_bytes))
        written[placed[group]] += size
    group, shard, piece = (unused_name(docs, name) for name in ("_group", "_shard", "_piece"))
    spark = docs.sparkSession
    table = spark.createDataFrame(places, f"{group} int, {shard} int, {piece} int")  # at most GROUPS rows
    (docs.withColumn(group, _group(_hash(text), F.col(key), divided)).join(F.broadcast(table), group)
         .repartition(shard, piece).select(*(f"`{c}`" for c in schema.names), shard, piece)
         .write.partitionBy(shard, piece).option("compression", "zstd").parquet(f"{path}/files"))
    stored_schema = StructType([*schema.fields, StructField(shard, IntegerType()), StructField(piece, IntegerType())])
    found = spark.read.schema(stored_schema).parquet(f"{path}/files")
    return [tuple(r) for r in found.groupBy("_metadata.file_path", shard).count().collect()]


def _write_layout(spark: SparkSession, path: str, files: list[tuple[str, int, int]]) -> None:
    before, rows = Counter(), []
    for file, shard, count in sorted(files):
        rows.append((file, shard, before[shard], count))
        before[shard] += count
    spark.createDataFrame(rows, LAYOUT).coalesce(1).write.parquet(f"{path}/layout")


def _read_files(spark: SparkSession, files: DataFrame, schema: StructType) -> tuple[DataFrame, str]:
    """The rows of the files of a layout, with a struct of its columns and the row's place in the file."""
    paths = [unquote(r.file) for r in files.select("file").collect()]
    docs = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    name = unused_name(docs, "_place")
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = docs.withColumn(name, place if paths else F.lit(None).cast("struct<file: string, row: bigint>"))
    # One row for each file, as many as Spark's driver lists anyway.
    known = files.select(F.struct("*").alias(name + "_file"))
    docs = docs.join(F.broadcast(known), F.col(f"{name}.file") == F.col(f"{name}_file.file"))
    return docs.select(*(f"`{c}`" for c in schema.names),
                       F.struct(f"{name}_file.*", f"{name}.row").alias(name)), name


def _file_bytes(blocks: list[Block], shards: int) -> int:
    return max(1, min(FILE_BYTES, sum(b.size for b in blocks) // (shards * FILES_PER_SHARD)))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to the new folder ``path`` in shards of nearly equal bytes.

    A row counts the bytes of its text and 16 more; a null text has none.  Equal
    texts, repeated rows among them, lie in one shard, unless their copies alone
    exceed it; those are dealt by ``key``.  An empty table gives a corpus without files.
    """
    blocks, divided = _measure(docs, F.lit(0), F.lit(""), shards, key, text)
    files = _write_files(docs, docs.schema, path, blocks, place_groups(blocks, shards), divided,
                         _file_bytes(blocks, shards), key, text)
    _write_layout(docs.sparkSession, path, files)


def reshard(spark: SparkSession, old: str, new: str, shards: int, schema: StructType, key: str = "doc_id",
            text: str = "text") -> None:
    """Lay out the corpus in ``old`` in another number of shards, described in the new folder ``new``.

    ``schema`` is that of the documents.  ``new`` gets the files that change and
    refers to the others in ``old``, which must be kept.  Rows are placed as in
    ``write_shards``.
    """
    layout = spark.read.schema(LAYOUT).parquet(f"{old}/layout")
    docs, place = _read_files(spark, layout, schema)
    blocks, divided = _measure(docs, F.col(f"{place}.shard"), F.col(f"{place}.file"), shards, key, text)
    placed = place_groups(blocks, shards)
    changed = {b.file for b in blocks if placed[b.group] != b.shard}
    kept = [(r.file, r.shard, r.rows) for r in layout.collect() if r.file not in changed]
    docs, _ = _read_files(spark, layout.where(F.col("file").isin(changed)), schema)
    files = _write_files(docs, schema, new, [b for b in blocks if b.file in changed], placed, divided,
                         _file_bytes(blocks, shards), key, text)
    _write_layout(spark, new, kept + files)


def read_shards(spark: SparkSession, path: str, schema: StructType, text: str = "text") -> DataFrame:
    """The documents of a corpus with their ``size``, ``shard`` and ``slot``, which counts from 0 in each shard.

    These replace columns of the same names.
    """
    docs, place = _read_files(spark, spark.read.schema(LAYOUT).parquet(f"{path}/layout"), schema)
    return docs.withColumns({"size": _size(text), "shard": F.col(f"{place}.shard"),
                             "slot": F.col(f"{place}.before") + F.col(f"{place}.row")}).drop(place)
