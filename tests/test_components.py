"""Connected components against a plain search."""

import random

from martforge.operators.components import connected_components


def test_every_linked_node_has_its_component(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 112)]
    links += [(7, 7), (200, None), (None, 201)]
    linked = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    least = {node: node for pair in linked for node in pair}
    while any(least[a] != least[b] for a, b in linked):
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len(least)
    assert {r["node"]: r["component"] for r in rows} == least
