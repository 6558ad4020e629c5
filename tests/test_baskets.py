from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import fact_rows, make_df, values
from tillhouse.baskets import itemsets, pairs
from tillhouse.operators import graph


def random_baskets():
    rng = Random(5)
    sizes = [40, 30, 30, 25, 12, 9, 9, *rng.choices(range(1, 6), k=80)]
    return [sorted(rng.sample(range(40), size)) for size in sizes]


def count_frequent_subsets(baskets, size, min_support):
    counts = Counter(
        subset for basket in baskets for subset in combinations(basket, size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


def table(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), columns)
    )


@pytest.mark.parametrize("at_least", [1, 2, 3, 5])
def test_pair_counts_are_exact_with_many_large_orders(spark, monkeypatch, at_least):
    monkeypatch.setattr(pairs, "_CHUNK", 4)
    baskets = random_baskets()
    rows = [
        (str(order), product)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    result = pairs.shared_orders(
        table(spark, rows, "order_id", "product_sk"), at_least, 4
    )
    assert {(a, b): count for a, b, count in values(result)} == count_frequent_subsets(
        baskets, 2, at_least
    )


def test_order_with_every_product_is_counted_without_pair_explosion(spark):
    # An order with 200,000 products would expand to 20 billion pairs.
    large_order = spark.range(200_000).select(F.lit("all"), "id")
    small_orders = [("x", 1), ("x", 2), ("y", 1), ("y", 2), ("y", 3)]
    items = table(spark, small_orders, "order_id", "product_sk").union(large_order)
    assert values(pairs.shared_orders(items, at_least=2)) == [
        (1, 2, 3),
        (1, 3, 2),
        (2, 3, 2),
    ]


def test_frequent_itemsets_match_brute_force(spark):
    baskets = random_baskets()
    order_lines = [
        {"order_id": str(order), "product_sk": 99 - product}
        for order, basket in enumerate(baskets)
        for product in basket + basket[:1]
    ]
    products = [{"product_sk": 99 - n, "product_id": f"{n:02}"} for n in range(40)]
    result = itemsets.find_frequent_itemsets(
        make_df(spark, "fact_sales", fact_rows(order_lines)),
        make_df(spark, "dim_product", products),
    )
    expected = {
        (*(f"{n:02}" for n in subset), *[None] * (4 - size), size, count)
        for size in (2, 3, 4)
        for subset, count in count_frequent_subsets(baskets, size, 5).items()
    }
    assert {row[4] for row in expected} == {2, 3, 4}
    assert Counter(values(result)) == Counter(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = list(range(300))
    star = list(range(1000, 1050))
    cycle = [2000, 2001, 2002]
    edges = [*zip(chain, chain[1:], strict=False), *combinations(cycle, 2)]
    edges += [(leaf, star[0]) for leaf in star[1:]]
    components = {}
    for node, component in values(
        graph.connected_components(table(spark, edges, "a", "b"))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [chain, star, cycle]


def test_pagerank_matches_reference_when_hub_edges_are_salted(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 3)
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [(1, 2, 7)]
    weights = {(a, b): w for a, b, w in edges} | {(b, a): w for a, b, w in edges}
    out_weights = [
        sum(w for (a, _), w in weights.items() if a == node) for node in range(12)
    ]
    scores = [1 / 12] * 12
    for _ in range(7):
        contribs = [
            (b, scores[a] * w / out_weights[a]) for (a, b), w in weights.items()
        ]
        scores = [
            0.15 / 12 + 0.85 * sum(s for b, s in contribs if b == node)
            for node in range(12)
        ]
    actual = values(
        graph.pagerank(table(spark, edges, "a", "b", "w"), "w", iterations=7)
    )
    assert [score for _, _, score in actual] == pytest.approx(scores, rel=1e-12)
    assert actual[0][:2] == (0, 11)


def test_tiled_pairs_avoid_partition_skew_for_large_orders(spark):
    items = spark.range(6000).selectExpr("id % 2 AS order_id", "id div 2 AS product_sk")
    counts_df = (
        pairs.generate_tiled_pairs(items).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 3000 * 2999
    assert max(partition_sizes) < sum(partition_sizes) / 4
