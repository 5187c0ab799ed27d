"""Name clusters against a brute-force comparison of every pair of names."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from petromart.jobs import analytics


def _key(name):
    return re.sub(r"^[ \t]+|[ \t]+$", "", name).upper()


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1:]


def brute_force(folder):
    master = {_key(n) for n in pq.read_table(f"{folder}/dim_asset.parquet").column("asset_name").to_pylist()
              if n is not None}
    nodes = set(master)
    for t in ("stg_production_hourly", "stg_downtime_events"):
        nodes |= {_key(n) for n in pq.read_table(f"{folder}/{t}.parquet").column("asset_name").to_pylist()
                  if n is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_len = {}
    for n in nodes:
        by_len.setdefault(len(n), []).append(n)
    for n in nodes:
        for m in by_len.get(len(n), []) + by_len.get(len(n) + 1, []):
            if _one_edit(n, m):
                ra, rb = find(n), find(m)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            least = min(members)
            for m in members:
                out[m] = (least, len(members), m in master)
    return out


def test_clusters_match_brute_force(spark, folder):
    got = {r["name_key"]: (r["cluster_id"], r["cluster_size"], r["in_master"])
           for r in analytics.asset_name_clusters(spark, folder).collect()}
    assert got == brute_force(folder)
