"""Graph projections and two-colouring against brute-force versions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, deque

from tessera.operators.graph import ordered_cooccurrence, two_colouring, weighted_projection

# Made-up links: one hot group holding most members, repeated links, a null
# member and a null group.
LINKS = ([("hot", f"m{i:02d}") for i in range(40)] + [("g1", "m01"), ("g1", "m02"),
         ("g1", "m02"), ("g2", "m03"), ("g2", "x"), ("g3", "solo"), ("g4", None),
         (None, "m05")])


def test_weighted_projection_counts_shared_groups(spark):
    df = spark.createDataFrame(LINKS, "g string, m string")
    # chunk=7 forces the hot group to be split over several salts
    got = {(r.source, r.target): r.weight
           for r in weighted_projection(df, "g", "m", chunk=7).collect()}
    groups = defaultdict(set)
    for g, m in LINKS:
        if g is not None and m is not None:
            groups[g].add(m)
    want = Counter()
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            want[(a, b)] += 1
    assert got == dict(want)
    assert sum(got.values()) == sum(len(s) * (len(s) - 1) // 2 for s in groups.values())


def test_ordered_cooccurrence_counts_position_pairs(spark):
    # (item, seq, member); seq 3 is delivered twice as an identical copy
    events = [("i1", 1, "a"), ("i1", 2, "b"), ("i1", 3, "a"), ("i1", 3, "a"),
              ("i1", 4, "c"), ("i2", 1, "b"), ("i2", 2, "b"), ("i3", 1, "z")]
    df = spark.createDataFrame(events, "item string, seq long, member string")
    got = {(r.source, r.target, r.item): r.counts
           for r in ordered_cooccurrence(df, "item", "member", "seq", chunk=2).collect()}
    want = Counter()
    by_item = defaultdict(list)
    for item, seq, member in events:
        by_item[item].append((seq, member))
    for item, rows in by_item.items():
        rows.sort()
        for i, j in itertools.combinations(range(len(rows)), 2):
            want[(rows[i][1], rows[j][1], item)] += 1
    assert got == dict(want)


def test_two_colouring_matches_breadth_first_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"),          # path: bipartite
             ("x", "y"), ("y", "z"), ("z", "x"),          # triangle: not bipartite
             ("p", "q"), ("q", "p"), ("r", "r")]          # repeated edge, self-loop
    df = spark.createDataFrame(edges, "s string, t string")
    got = {r.id: (r.component, r.side, r.is_bipartite)
           for r in two_colouring(df, "s", "t").collect()}
    adj = defaultdict(set)
    for s, t in edges:
        adj[s].add(t)
        adj[t].add(s)
    want = {}
    seen = set()
    for start in sorted(adj):
        if start in seen:
            continue
        dist = {start: 0}
        queue = deque([start])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        ok = all(dist[u] % 2 != dist[v] % 2 for u in dist for v in adj[u] if u != v)
        for node, d in dist.items():
            want[node] = (start, d % 2, ok)
        seen |= set(dist)
    assert got == want


def test_bipartite_sides_of_stored_directory_match_breadth_first_search(spark):
    import os

    import duckdb

    from tessera.plans import directory
    from tests.conftest import table_sets
    for data_dir in table_sets("sf0.001", "odd"):
        path = os.path.join(data_dir, "staff_directory.parquet")
        links = duckdb.connect().execute(
            f"SELECT DISTINCT name, g FROM (SELECT name, research_area AS g FROM '{path}' "
            f"UNION ALL SELECT name, committee_title FROM '{path}') "
            "WHERE name IS NOT NULL AND g IS NOT NULL").fetchall()
        adj = defaultdict(set)
        for a, b in links:
            adj[a].add(b)
            adj[b].add(a)
        want = {}
        for start in sorted(adj):
            if start in want:
                continue
            dist = {start: 0}
            queue = deque([start])
            while queue:
                u = queue.popleft()
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        queue.append(v)
            ok = all(dist[u] % 2 != dist[v] % 2 for u in dist for v in adj[u] if u != v)
            for node, d in dist.items():
                want[node] = (start, d % 2, ok)
        got = {r.id: (r.component, r.side, r.is_bipartite)
               for r in directory.bipartite_sides(spark, data_dir).collect()}
        assert got == want, data_dir


def test_two_colouring_of_a_long_path(spark):
    path = [(f"n{k:05}", f"n{k + 1:05}") for k in range(1500)]
    got = {r.id: (r.component, r.side, r.is_bipartite)
           for r in two_colouring(spark.createDataFrame(path, "s string, t string"), "s", "t").collect()}
    assert got == {f"n{k:05}": ("n00000", k % 2, True) for k in range(1501)}


def test_pairs_of_members_with_few_groups_are_not_shuffled(spark):
    links = spark.createDataFrame([(g, m) for m in range(60) for g in {m % 3, m % 4, 9}], "g long, m long")
    got = weighted_projection(links, "g", "m")
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    groups = [{m % 3, m % 4, 9} for m in range(60)]
    assert sorted(map(tuple, got.collect())) == [(a, b, len(groups[a] & groups[b])) for a in range(60) for b in range(a + 1, 60)]


def test_members_with_few_and_with_many_groups_are_paired(spark):
    groups = [set(range(m % 5, 40 if m % 7 == 0 else m % 5 + 3)) for m in range(40)]
    links = spark.createDataFrame([(g, m) for m, own in enumerate(groups) for g in own], "g long, m long")
    expected = [(a, b, len(groups[a] & groups[b])) for a in range(40) for b in range(a + 1, 40) if groups[a] & groups[b]]
    assert sorted(map(tuple, weighted_projection(links, "g", "m", chunk=5).collect())) == expected


def test_more_pairs_are_made_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tessera.operators.graph.TASK_PAIRS", 100)
    events = spark.createDataFrame([("item", f"m{k % 5}", k) for k in range(100)], "g string, m string, k long")
    got = ordered_cooccurrence(events, "g", "m", "k")
    assert got.rdd.getNumPartitions() == 50
    assert sum(r["counts"] for r in got.collect()) == 100 * 99 // 2
