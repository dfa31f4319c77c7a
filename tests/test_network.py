from collections import deque

import pandas as pd
import pytest

from contrail.plans import network as nw


def _edges(folder):
    f = pd.read_parquet(f"{folder}/dim_flight.parquet")
    a = set(pd.read_parquet(f"{folder}/dim_airport.parquet").airport_key.dropna().astype(int))
    f = f.dropna(subset=["departure_airport_key", "arrival_airport_key"])
    out = {}
    for s, d in zip(f.departure_airport_key.astype(int), f.arrival_airport_key.astype(int)):
        if s != d and s in a and d in a:
            out[(s, d)] = out.get((s, d), 0) + 1
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_hops_match_breadth_first_search(spark, request, which):
    folder = request.getfixturevalue(which)
    adj = {}
    for s, d in _edges(folder):
        adj.setdefault(s, set()).add(d)
    want = {}
    for origin in adj:
        dist = {origin: 0}
        queue = deque([origin])
        while queue:
            u = queue.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for v, h in dist.items():
            if v != origin:
                want[(origin, v)] = h
    got = {(r[0], r[1]): r[2] for r in nw.run_route_network_hops(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pagerank_matches_power_iteration(spark, request, which):
    import numpy as np

    folder = request.getfixturevalue(which)
    edges = _edges(folder)
    nodes = sorted({s for s, _ in edges} | {d for _, d in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (s, _), w in edges.items():
        out[idx[s]] += w
    m = np.zeros((n, n))
    for (s, d), w in edges.items():
        m[idx[d], idx[s]] += w / out[idx[s]]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    got = {row.airport_key: row.rank for row in nw.run_airport_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9
