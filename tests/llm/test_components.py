"""Connected components against a plain search, in one go and with links added later."""

import random

from ecoframe.llm.components import components, merged


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_links_added_later_join_components(spark):
    rng = random.Random(8)
    chain = [(k, k + 1) for k in range(1000, 1020)]
    first = [(rng.randrange(60), rng.randrange(60)) for _ in range(25)] + chain
    later = [(rng.randrange(80), rng.randrange(80)) for _ in range(25)] + [(1010, 5), (1020, 1000), (7, 7)]
    table = [spark.createDataFrame(x, "a long, b long") for x in (first, later)]
    groups = components(table[0])
    assert dict(map(tuple, groups.collect())) == smallest_reachable(first)
    assert sorted(map(tuple, merged(groups, table[1]).collect())) == sorted(smallest_reachable(first + later).items())
    assert sorted(merged(groups, table[1].limit(0)).collect()) == sorted(groups.collect())
