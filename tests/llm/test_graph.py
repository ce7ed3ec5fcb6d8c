"""Connected components against a search of the whole graph."""

import random

import pytest

from orderlens.llm.graph import connected_components, connecting_edges


@pytest.mark.parametrize("edges_a_task", [40, 100_000])
def test_components_equal_a_search(spark, edges_a_task):
    """Long chains, a star around a large node, repeated edges and loops, in one task and in several."""
    rng = random.Random(3)
    numbers = rng.sample(range(-10_000, 10_000), 400)
    edges = list(zip(numbers[:80], numbers[1:81])) + [(max(numbers), n) for n in numbers[100:160]]
    edges += [tuple(rng.sample(numbers[200:], 2)) for _ in range(90)] + edges[:9] + [(5, 5)]
    near: dict = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        todo = [start] if start not in expected else []
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = start
                todo += near[node]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(6), edges_a_task).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {node: root for node, root in expected.items() if len(near[node] - {node})}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edges_of_many_tasks_shrink_to_one_forest(spark):
    numbers = spark.range(60)
    pairs = numbers.toDF("a").join(numbers.toDF("b")).where("a > b and a % 2 = b % 2").repartition(16)
    kept = connecting_edges(pairs)
    assert kept.count() == 58
    assert {root for _, root in connected_components(kept).collect()} == {0, 1}
