"""Connected components and PageRank on the product co-purchase graph."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.baskets.pairs import (
    get_order_items,
    compute_product_support,
    shared_orders,
)
from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.scratch import materialize


def find_affinity_groups(
    fact: DataFrame,
    products: DataFrame,
    min_orders: int = 2,
    min_jaccard: Fraction = Fraction("0.05"),
) -> DataFrame:
    """Assign each sold product to its connected component in the co-purchase graph.

    An edge connects two products if they share at least ``min_orders`` orders and their order sets
    have a Jaccard similarity of at least ``min_jaccard``. A group's ID is its smallest product ID.
    """
    items = get_order_items(fact, products)
    support = materialize(compute_product_support(items, products))
    order_counts = support.select("product_sk", "orders")
    intersection_size = F.col("shared_orders")
    union_size = F.col("orders_a") + F.col("orders_b") - intersection_size
    edges = (
        shared_orders(items, min_orders)
        .join(order_counts.toDF("a", "orders_a"), "a")
        .join(order_counts.toDF("b", "orders_b"), "b")
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
    )
    components = connected_components(edges).toDF("product_sk", "component")
    members = materialize(
        support.join(components, "product_sk", "left").select(
            "product_id", F.coalesce("component", "product_sk").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(materialize(groups), "component").drop("component")


def compute_pagerank(
    fact: DataFrame, products: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Compute PageRank over pairs sharing at least ``min_orders`` orders, weighted by that count."""
    edges = shared_orders(get_order_items(fact, products), min_orders)
    scores = pagerank(edges, "shared_orders").withColumnRenamed("node", "product_sk")
    return scores.join(products, "product_sk").select(
        "product_id", "neighbours", "score"
    )
