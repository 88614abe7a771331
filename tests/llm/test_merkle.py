"""The manifest against a plain tree over made-up rows."""

from __future__ import annotations

import hashlib

import pytest

from storepulse.llm import merkle

SCHEMA = "doc_id long, source string, text string, now string, hash string, place string"
COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each node the (left, right) siblings on its way there."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for n in run:
                sides = "".join(nodes[run[0]:n]), "".join(nodes[n + 1:run[-1] + 1])
                for m in members[n]:
                    ways[m].append(sides)
        nodes, members = [sha(*(nodes[n] for n in run)) for run in runs], [sum((members[n] for n in run), []) for run in runs]
    return nodes[0], ways


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    trees = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        docs = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3])))
        trees.append((docs, *plain_tree([leaf(d[:3]) for d in docs])))
    root, upper = plain_tree([t[1] for t in trees])
    return sorted((repr(d[0]), leaf(d[:3]), subroot, root, tuple(way + up), leaf((d[0], d[1], d[3])) == leaf(d[:3]))
                  for (docs, subroot, ways), up in zip(trees, upper) for d, way in zip(docs, ways))


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    result = merkle.verify_documents(docs, COLUMNS, {"text": "now"}).collect()
    return sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.siblings), r.verified)
                  for r in result)


# Made-up rows: nulls everywhere, a repeated row and key, a long text, groups of 1 to 11 leaves.
ODD_ROWS = [(None, None, None, None), (1, None, "a", "a"), (1, None, "a", "a"), (1, None, "b", "changed"),
            (2, "é", "", ""), (3, "z", None, ""), (4, "z", "long " * 50_000, "long " * 50_000),
            *((i, "many", f"text {i}", f"text {i % 7}") for i in range(10, 21))]


@pytest.mark.parametrize("rows", [ODD_ROWS, [(5, "a", "x", "x")], [(5, "a", "x", "x"), (6, "b", "y", "z")]],
                         ids=["odd rows", "one row", "single leaves"])
def test_equals_a_plain_tree(spark, rows):
    assert found(spark, rows) == plain_manifest(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark, []) == []
