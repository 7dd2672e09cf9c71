"""Rename-graph components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from tendero.plans.keys import rename_components


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for entity, a, b in edges:
        ra, rb = find((entity, a)), find((entity, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {node: find(node)[1] for node in list(parent)}


def chain_edges(entity, names):
    return [(entity, names[i], names[i + 1]) for i in range(len(names) - 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_long_chains_settle_to_their_smallest_key(spark, seed):
    rng = random.Random(seed)
    edges = []
    # A chain much longer than any round count, its smallest key at the far end.
    edges += chain_edges("customer", [f"c{n:04d}" for n in range(400, 0, -1)])
    # Chains in shuffled order, joined by a few cross links; the same key text
    # under another entity is a different key.
    names = [f"p{n:04d}" for n in range(300)]
    rng.shuffle(names)
    edges += chain_edges("product", names[:150]) + chain_edges("product", names[150:])
    edges.append(("product", names[10], names[200]))
    edges += chain_edges("seller", [f"c{n:04d}" for n in range(5, 60)])
    edges.append(("seller", "lonely", "lonely"))
    rng.shuffle(edges)
    renames = spark.createDataFrame(
        [(i, e, a, b) for i, (e, a, b) in enumerate(edges)], "rename_id long, entity string, old_key string, new_key string"
    )
    got = {(r["entity"], r["key"]): r["component"] for r in rename_components(renames).collect()}
    assert got == union_find_components(edges)
