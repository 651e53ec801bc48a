"""Connected components of made-up graphs, compared with a plain search."""

from __future__ import annotations

import random

from stockscope.operators.graph import connected_components


def components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    name = {}
    for start in sorted(near):
        waiting = [start] if start not in name else []
        while waiting:
            node = waiting.pop()
            if node not in name:
                name[node] = start
                waiting.extend(near[node])
    return name


def test_chains_stars_and_loops(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 200)
    links = list(zip(ids[:60], ids[1:61]))  # a long chain in random order
    links += [(i, i + 1) for i in range(20_000, 20_040)]  # a chain in order
    links += [(ids[100], i) for i in ids[101:150]] + [(ids[170], ids[170])] + links[:5]
    table = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    assert {r.id: r.component_id for r in connected_components(table).collect()} == components(links)
    assert connected_components(table.limit(0)).collect() == []
