"""Connected components on chains, hubs and odd links, against a plain union-find."""

from __future__ import annotations

import random

import pytest

from ledgerline.operators.components import connected_components
from ledgerline.operators.identity import customer_identity_groups


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def shuffled_chain(n, seed):
    ids = list(range(n))
    random.Random(seed).shuffle(ids)
    return list(zip(ids, ids[1:]))


@pytest.mark.parametrize("links", [
    shuffled_chain(200, 1),
    [(0, i) for i in range(1, 300)] + [(500, i) for i in range(250, 280)],
    [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None), (7, 6)],
    [],
], ids=["chain", "hubs", "odd", "empty"])
def test_matches_union_find(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(links)


def test_long_identity_chain_is_one_group(spark):
    # Ids i and i+1 share a made-up name; the ids are shuffled so that the smallest is somewhere inside.
    rows = [(i, f"nome {k} x", "SP") for k, pair in enumerate(shuffled_chain(2000, 3)) for i in pair]
    got = customer_identity_groups(spark.createDataFrame(rows, "ClienteID long, Cliente string, Estado string")).collect()
    assert len(got) == 2000
    assert {(r.group_id, r.group_size) for r in got} == {(0, 2000)}
