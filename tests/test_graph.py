"""Shared-customer graph: pair counts, components and PageRank against brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from storepulse.operators import graph
from storepulse.operators.graph import connected_components, weighted_pagerank
from storepulse.session import checkpoint_root


def _components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen, out = set(), {}
    for start in adj:
        if start in seen:
            continue
        stack, comp = [start], []
        seen.add(start)
        while stack:
            v = stack.pop()
            comp.append(v)
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for v in comp:
            out[v] = (min(comp), len(comp))
    return out


def test_components_match_search(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (20, 21), (21, 22), (22, 20), (5, 4), (30, 31)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = _components(edges)
    assert got == {v: c for v, (c, _) in expected.items()}


def test_pagerank_is_the_fixed_point(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 5.0), (4, 5, 1.0), (6, 7, 2.0)]
    got = {r.node: r.rank for r in weighted_pagerank(spark.createDataFrame(edges, "src long, dst long, weight double"))
           .collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_a_graph_without_edges_has_no_ranks(spark):
    checkpoint_root(spark)
    assert weighted_pagerank(spark.createDataFrame([], "src long, dst long, weight long")).collect() == []


def test_ranks_take_few_steps(spark, monkeypatch):
    # Two parts of very different weight, between which ranks flow only by teleports: applying the formula
    # again and again takes over a hundred steps.
    steps, inflow = [], graph._inflow
    monkeypatch.setattr(graph, "_inflow", lambda *args: steps.append(1) or inflow(*args))
    edges = [(1, 2, 100), (2, 3, 50), (3, 1, 70), (4, 5, 1), (5, 6, 2)]
    found = weighted_pagerank(spark.createDataFrame(edges, "src long, dst long, weight long")).collect()
    assert abs(sum(r["rank"] for r in found if r.node <= 3) - 0.5) < 1e-9
    assert len(steps) <= 10
