from barkeep.operators.baskets import ingredient_components
from barkeep.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    baskets = spark.createDataFrame([([f"n{i:04}", f"n{i + 1:04}"],) for i in range(300)] + [(["alone"],)], "items array<string>")
    got = {(r.component, r.component_size) for r in ingredient_components(baskets).collect()}
    assert got == {("n0000", 301), ("alone", 1)}


def test_components_of_random_graphs(spark):
    import random

    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(None, 3)]
    parent = list(range(300))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges[:-1]:
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    assert got == {i: root(i) for a, b in edges[:-1] if a != b for i in (a, b)}
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0
