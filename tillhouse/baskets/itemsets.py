"""Frequent itemset mining over orders.

Itemsets grow one product at a time, as in Apriori, and their supporting orders are tracked as rows,
as in Eclat. Products within an itemset are ordered by ascending support, so a very common product
is only looked up for itemsets that rarer products have already narrowed down. No order is ever
collected or expanded into its subsets.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.baskets.pairs import (
    get_order_items,
    compute_product_support,
    shared_orders,
)
from tillhouse.scratch import materialize


def find_frequent_itemsets(
    fact: DataFrame, products: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` products found in at least ``min_orders`` orders.

    Columns ``product_1`` onwards hold the product IDs in ascending order, padded with nulls.
    """
    items = get_order_items(fact, products)
    support = materialize(compute_product_support(items, products))
    pairs = materialize(
        _orient_pairs_by_support(shared_orders(items, min_orders), support)
    )

    product_cols = [f"product_{position}" for position in range(1, max_size + 1)]
    levels = [pairs]
    supporting_orders = items.withColumnRenamed("product_sk", product_cols[0])
    for size in range(3, max_size + 1):
        candidates = materialize(
            _generate_candidates(levels[-1], pairs, product_cols[:size])
        )
        supporting_orders = materialize(
            _find_supporting_orders(candidates, supporting_orders, items)
        )
        candidate_support = supporting_orders.groupBy(*product_cols[:size]).agg(
            F.count("*").alias("orders")
        )
        levels.append(candidate_support.filter(F.col("orders") >= min_orders))

    itemsets = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
    )
    exploded_itemsets = itemsets.withColumn(
        "product_sk", F.explode(F.array(*product_cols))
    )
    itemsets_with_ids = (
        exploded_itemsets.join(support.drop("orders"), "product_sk")
        .groupBy(*product_cols, "orders")
        .agg(F.sort_array(F.collect_list("product_id")).alias("ids"))
    )
    return itemsets_with_ids.select(
        *(
            F.get("ids", index).alias(product_col)
            for index, product_col in enumerate(product_cols)
        ),
        F.size("ids").alias("set_size"),
        "orders",
    )


def _orient_pairs_by_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    sort_keys = support.select("product_sk", F.struct("orders", "product_sk"))
    pairs_with_sort_keys = pairs.join(sort_keys.toDF("a", "x"), "a").join(
        sort_keys.toDF("b", "y"), "b"
    )
    return pairs_with_sort_keys.select(
        F.least("x", "y")["product_sk"].alias("product_1"),
        F.greatest("x", "y")["product_sk"].alias("product_2"),
        F.col("shared_orders").alias("orders"),
    )


def _generate_candidates(
    frequent_itemsets: DataFrame, pairs: DataFrame, product_cols: list[str]
) -> DataFrame:
    """Extend frequent k-itemsets by one product, pruning candidates with an infrequent k-subset."""
    k_itemsets = frequent_itemsets.drop("orders")
    candidates = k_itemsets.join(
        pairs.drop("orders").toDF(*product_cols[-2:]), product_cols[-2]
    )
    for other_cols in combinations(product_cols[:-1], len(product_cols) - 2):
        subset_cols = [*other_cols, product_cols[-1]]
        if subset_cols != product_cols[-2:]:
            candidates = candidates.join(
                k_itemsets.toDF(*subset_cols), subset_cols, "left_semi"
            )
    return candidates.select(*product_cols)


def _find_supporting_orders(
    candidates: DataFrame, prefix_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per candidate and supporting order, searching orders that contain its prefix."""
    prefix_cols = [name for name in candidates.columns if name in prefix_orders.columns]
    supporting_orders = prefix_orders.join(candidates, prefix_cols)
    for product_col in candidates.columns[len(prefix_cols) :]:
        item_lookup = items.withColumnRenamed("product_sk", product_col)
        supporting_orders = supporting_orders.join(
            item_lookup, ["order_id", product_col], "left_semi"
        )
    return supporting_orders
