"""Exact product co-occurrence counts that avoid quadratic pair expansion for large orders.

An order of up to ``SMALL_ORDER_THRESHOLD`` products yields fewer than half that many pairs per
product, so small orders scale linearly with the number of lines. Larger orders use prefix
filtering, as in set-similarity joins: two products that share t orders must share one that is not
among the t - 1 largest orders of either. Those orders are deferred for each product, candidate
pairs are generated from the remaining orders, and the deferred orders are only looked up for
existing candidates. An order containing every product is thus fully counted without a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.scratch import materialize, materialize_with_count

SMALL_ORDER_THRESHOLD = 32

_CHUNK = 256
_ITEM_COLUMNS = ["order_id", "product_sk"]


def get_order_items(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize the distinct (``order_id``, ``product_sk``) pairs for known products."""
    # Join last: Spark does not split a skewed join partition if a downstream aggregation relies on
    # the join's partitioning.
    return materialize(
        fact.select(*_ITEM_COLUMNS).distinct().join(products, "product_sk", "left_semi")
    )


def compute_product_support(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``product_sk``, ``product_id`` and the ``orders`` count per product in ``items``."""
    order_counts = items.groupBy("product_sk").agg(F.count("*").alias("orders"))
    return products.select("product_sk", "product_id").join(order_counts, "product_sk")


def shared_orders(
    items: DataFrame, at_least: int, small_order_threshold: int = SMALL_ORDER_THRESHOLD
) -> DataFrame:
    """Return product key pairs (``a`` < ``b``) with a ``shared_orders`` count >= ``at_least``."""
    order_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    large_orders, large_order_count = materialize_with_count(
        order_sizes.filter(F.col("size") > small_order_threshold)
    )
    small_order_pairs = _pairs_in_small_orders(
        items.join(large_orders, "order_id", "left_anti")
    )
    if not large_order_count:
        return _count_cooccurrences(small_order_pairs).filter(
            F.col("shared_orders") >= at_least
        )

    large_order_items = items.join(large_orders, "order_id")
    order_size_window = Window.partitionBy("product_sk").orderBy(
        F.desc("size"), "order_id"
    )
    ranked_items = large_order_items.withColumn(
        "place", F.row_number().over(order_size_window)
    )
    deferred_items = materialize(
        ranked_items.filter(F.col("place") < at_least).select(*_ITEM_COLUMNS)
    )
    prefix_items = large_order_items.join(deferred_items, _ITEM_COLUMNS, "left_anti")
    candidates = materialize(
        _count_cooccurrences(
            small_order_pairs.union(generate_tiled_pairs(prefix_items))
        )
    )

    deferred_counts = _count_cooccurrences(
        _find_deferred_cooccurrences(candidates, deferred_items, large_order_items)
    )
    grouped_counts = candidates.union(deferred_counts).groupBy("a", "b")
    return grouped_counts.agg(F.sum("shared_orders").alias("shared_orders")).filter(
        F.col("shared_orders") >= at_least
    )


def mine_association_rules(
    fact: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders, with lift and both confidences."""
    items = get_order_items(fact, products)
    total_orders = items.agg(F.count_distinct("order_id")).scalar()
    support = materialize(compute_product_support(items, products)).select(
        "product_sk", F.struct("product_id", "orders")
    )
    pairs = (
        shared_orders(items, min_orders)
        .join(support.toDF("a", "x"), "a")
        .join(support.toDF("b", "y"), "b")
    )
    product_a = F.least("x", "y")
    product_b = F.greatest("x", "y")
    pair_support = F.col("shared_orders").cast("double")
    lift_denominator = product_a["orders"].cast("double") * product_b["orders"]
    return pairs.select(
        product_a["product_id"].alias("product_a"),
        product_b["product_id"].alias("product_b"),
        "shared_orders",
        product_a["orders"].alias("orders_a"),
        product_b["orders"].alias("orders_b"),
        ratio(pair_support, product_a["orders"]).alias("confidence_a"),
        ratio(pair_support, product_b["orders"]).alias("confidence_b"),
        ratio(pair_support * total_orders, lift_denominator).alias("lift"),
    )


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared_orders"))


def _pairs_in_small_orders(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_sk")).alias("all")
    )
    exploded_baskets = baskets.select("all", F.posexplode("all").alias("index", "a"))
    subsequent_products = F.slice("all", F.col("index") + 2, F.size("all"))
    return exploded_baskets.select("a", F.explode(subsequent_products).alias("b"))


def generate_tiled_pairs(items: DataFrame) -> DataFrame:
    """Generate pairs from prefix-filtered large orders, distributed as tiles (pairs of chunks)."""
    order_sizes = materialize(items.groupBy("order_id").count())
    items_with_chunk_count = items.join(order_sizes, "order_id").withColumn(
        "chunks", F.ceil(F.col("count") / _CHUNK)
    )
    chunks = items_with_chunk_count.groupBy(
        "order_id", "chunks", F.pmod(F.xxhash64("product_sk"), "chunks").alias("chunk")
    ).agg(F.collect_list("product_sk").alias("products"))
    target_chunk = F.explode(F.sequence(F.lit(0), F.col("chunk"))).alias("chunk")
    replicated_chunks = chunks.select(
        "order_id",
        F.col("chunk").alias("home"),
        F.col("products").alias("visitors"),
        target_chunk,
    )
    # Repartition explicitly: tiles are small but expensive to expand, and Spark sizes partitions by
    # bytes, so it would otherwise put them all in one task.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = chunks.join(replicated_chunks, ["order_id", "chunk"]).repartition(
        num_partitions
    )
    exploded_tiles = tiles.select(
        "chunk", "home", "visitors", F.explode("products").alias("x")
    )
    pairs = exploded_tiles.withColumn("y", F.explode("visitors")).filter(
        "chunk < home OR x < y"
    )
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred_items: DataFrame, large_order_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared order deferred for one or both products."""
    exploded_pairs = candidates.select(
        "a", "b", F.explode(F.array("a", "b")).alias("product_sk")
    )
    other_product = F.when(F.col("product_sk") == F.col("a"), F.col("b")).otherwise(
        F.col("a")
    )
    probes = exploded_pairs.join(deferred_items, "product_sk").withColumn(
        "product_sk", other_product
    )
    return (
        probes.join(large_order_items, _ITEM_COLUMNS, "left_semi")
        .select("a", "b", "order_id")
        .distinct()
    )
