"""Connected components against a plain union-find on the same edges."""

from __future__ import annotations

import random

from ledgerloom.operators.graph import connected_components
from ledgerloom.plans import networks
from ledgerloom.sources.tables import Sources


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(400, 460)]   # a long chain
    edges += [(500, 500), (None, 3)]                 # a self-loop and a NULL end
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: (r["component"], r["component_size"])
           for r in connected_components(df).collect()}
    assert got == _union_find([e for e in edges if None not in e])


def test_transfer_components_cover_every_edge_account(spark, sf001):
    src = Sources(spark, sf001)
    comps = networks.internal_transfer_components(src.payments, src.bank_accounts)
    transfers = networks.internal_transfers(src.payments, src.bank_accounts)
    edges = [(r["account_id"], r["to_account_id"]) for r in transfers.collect()]
    expected = _union_find(edges)
    got = {r["account_id"]: (r["component_id"], r["component_size"]) for r in comps.collect()}
    assert got == expected
