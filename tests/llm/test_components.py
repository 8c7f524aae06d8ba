"""Connected components equal a plain search, also when large nodes are dealt over many keys."""

import random

import pytest

from epistar.llm import components


@pytest.mark.parametrize("task_edges", [100_000, 150])
def test_components_of_stars_chains_and_random_edges(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    r = random.Random(1)
    edges = ([(500, k) for k in range(501, 900)] + [(k, k + 1) for k in range(1000, 1040)]
             + [(r.randrange(2000, 2300), r.randrange(2000, 2300)) for _ in range(150)] + [(7, 7), (8, 9), (9, 8), (8, 9)])
    smallest = {n: n for edge in edges for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    linked = {n for a, b in edges if a != b for n in (a, b)}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((x.node, x.component) for x in got) == sorted((n, smallest[n]) for n in linked)
