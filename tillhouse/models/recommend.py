"""Product recommendations based on co-purchase association rules."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.baskets.pairs import shared_orders
from tillhouse.models.holdout import with_age
from tillhouse.models.shortlist import (
    SHRINKAGE,
    AFFINITY_WEIGHT,
    FIXED_POINT_SCALE,
    PopularityRanking,
    build_shortlists,
)
from tillhouse.operators.graph import symmetrize_edges
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.star import filter_dated_lines, with_customer, with_product
from tillhouse.scratch import materialize, materialize_with_count
from tillhouse.session import run_in_parallel

MAX_TOP_RULES = 256
PURCHASES_PER_BLOCK = 4096

_BLOCKS_PER_TASK = 8
_RANKS_PER_ROW = 10_000
_PURCHASE_KEY = ["customer_sk", "product_sk"]


def backtest_recommendations(
    fact: DataFrame, customers: DataFrame, products: DataFrame, holdout_days: int = 90
) -> DataFrame:
    """Return each customer's recommendations using only data before the last ``holdout_days``."""
    joined = with_product(with_customer(filter_dated_lines(fact), customers), products)
    lines = with_age(
        materialize(joined.select("order_id", "order_date", *_PURCHASE_KEY))
    )
    recommendations = recommend(lines.filter(F.col("age") >= holdout_days))
    return with_product(with_customer(recommendations, customers), products).select(
        "customer_id", "recommendation_rank", "product_id"
    )


def recommend(
    lines: DataFrame,
    count: int = 10,
    min_shared_orders: int = 1,
    head_rules: int = MAX_TOP_RULES,
    block_purchases: int = PURCHASES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each ``customer_sk`` in ``lines``.

    A product's score is its share of all purchases plus the customer's affinity for it: how often
    it co-occurs with the products they bought. Only products that provably cannot reach the top
    ``count`` are pruned. All orders are used, each at a cost quadratic in its size. Raising
    ``min_shared_orders`` avoids that cost for an order that covers much of the catalogue.

    Each purchase is shuffled by customer as a single row holding the product's top ``head_rules``
    rules, and tasks aggregate these in blocks of about ``block_purchases``. Weaker rules are looked
    up only for shortlisted candidates. Customers with more purchases than fit in a block, or whom
    the top rules cannot resolve, fall back to a distributed join on individual rules. Neither
    ``head_rules`` nor ``block_purchases`` changes the result.
    """
    bought, (order_items, purchase_count) = run_in_parallel(
        lines.sparkSession,
        [
            lambda: materialize(lines.groupBy(*_PURCHASE_KEY).count()),
            lambda: materialize_with_count(
                lines.select("order_id", "product_sk").distinct()
            ),
        ],
    )
    order_counts = order_items.groupBy("product_sk").agg(F.count("*").alias("orders"))
    customer_stats = bought.groupBy("customer_sk").agg(
        F.sum("count").alias("lines"), F.count("*").alias("owned")
    )
    popularity, customer_stats, pairs = run_in_parallel(
        lines.sparkSession,
        [
            lambda: number_rows(
                order_counts, [F.desc("orders"), "product_sk"], "place"
            ),
            lambda: materialize(customer_stats),
            lambda: shared_orders(order_items, min_shared_orders),
        ],
    )

    tables = (
        _build_association_rules(pairs, popularity),
        bought.join(customer_stats, "customer_sk"),
    )
    rules, purchases = run_in_parallel(
        lines.sparkSession, [partial(materialize, table) for table in tables]
    )
    share = F.col("orders") / max(purchase_count, 1)
    top_rules = materialize(
        popularity.join(_get_top_rules(rules, head_rules), "product_sk", "left")
    )
    eligible_purchases = purchases.filter(F.col("owned") <= block_purchases)
    num_blocks = eligible_purchases.count() // block_purchases + 1
    candidates = materialize(
        _generate_candidates(eligible_purchases, top_rules, share, count, num_blocks)
    )
    candidates = candidates.filter(F.isnotnull("place"))

    resolved_customers = materialize(candidates.select("customer_sk").distinct())
    customer_stats = materialize(
        customer_stats.join(resolved_customers, "customer_sk", "left_anti")
    )
    is_unresolved = F.equal_null("customer_sk", "left")
    bought = materialize(
        bought.join(
            customer_stats.select("customer_sk").toDF("left"), is_unresolved, "semi"
        )
    )
    scored = _score_candidates(
        candidates, eligible_purchases, top_rules, rules, share
    ).union(
        _score_by_rule_join(bought, customer_stats, popularity, rules, share, count)
    )
    ranked = scored.withColumn(
        "recommendation_rank", F.row_number().over(_score_rank_window())
    )
    return ranked.filter(F.col("recommendation_rank") <= count).select(
        "customer_sk", "recommendation_rank", "product_sk"
    )


def _score_rank_window() -> WindowSpec:
    return Window.partitionBy("customer_sk").orderBy(F.desc("score"), "product_sk")


def _affinity() -> Column:
    return F.floor(
        F.col("count")
        * F.col("confidence")
        / (F.col("lines") + SHRINKAGE)
        * FIXED_POINT_SCALE
    )


def _score(share: Column) -> Column:
    return (share + AFFINITY_WEIGHT * F.col("pull") / FIXED_POINT_SCALE).alias("score")


def _rule_sort_key() -> Column:
    """Return a sort key that orders a product's rules from strongest to weakest."""
    return F.struct((-F.col("shared_orders")).alias("weakness"), "place")


def _get_top_rules(rules: DataFrame, size: int) -> DataFrame:
    """Return each product's top ``size`` rules as arrays, and the sort key of the ``next`` rule."""
    rank = F.row_number().over(
        Window.partitionBy("product_sk").orderBy(F.desc("shared_orders"), "place")
    )
    ranked = rules.withColumn("rank", rank).filter(F.col("rank") <= size + 1)
    sorted_rules = F.sort_array(F.collect_list(_rule_sort_key()))
    rule_arrays = ranked.groupBy("product_sk").agg(sorted_rules.alias("all"))
    top_rules = F.slice("all", 1, size)
    return rule_arrays.select(
        "product_sk",
        top_rules["place"].cast("array<int>").alias("companions"),
        F.transform(top_rules, lambda rule: -rule["weakness"]).alias("shared"),
        F.get("all", size).alias("next"),
    )


def _generate_candidates(
    purchases: DataFrame,
    top_rules: DataFrame,
    share: Column,
    count: int,
    num_blocks: int,
) -> DataFrame:
    """Hash-partition customers into ``num_blocks`` blocks and run ``build_shortlists`` on each."""
    # Safe to collect: n purchases yield fewer than sqrt(2n) distinct shares.
    tiers = sorted(top_rules.groupBy(share).agg(F.max("place")).collect(), reverse=True)
    popularity = PopularityRanking(
        np.array([tier[0] for tier in tiers]), np.array([tier[1] for tier in tiers])
    )

    def process_block(block: pa.Table) -> pa.Table:
        return build_shortlists(block, popularity, count)

    top_rules = top_rules.withColumnRenamed("product_sk", "product")
    purchase_rules = purchases.join(
        top_rules, F.equal_null("product_sk", "product")
    ).select(
        *("customer_sk", "place", "count", "lines", "orders", "companions", "shared"),
        F.zeroifnull(-F.col("next.weakness")).alias("left_out"),
        F.pmod(F.xxhash64("customer_sk"), F.lit(num_blocks)).alias("block"),
    )
    # Each task sorts its blocks, so the number of blocks per task must not grow with the table.
    num_partitions = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        num_blocks // _BLOCKS_PER_TASK,
    )
    schema = f"customer_sk {dict(purchases.dtypes)['customer_sk']}, place bigint, pull bigint"
    return (
        purchase_rules.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def _score_candidates(
    candidates: DataFrame,
    purchases: DataFrame,
    top_rules: DataFrame,
    rules: DataFrame,
    share: Column,
) -> DataFrame:
    """Score each shortlisted product, adding the affinity from rules outside ``top_rules``."""
    truncated_products = materialize(
        top_rules.filter(F.isnotnull("next")).select("product_sk", "next")
    )
    tail_rules = rules.join(truncated_products, "product_sk").filter(
        _rule_sort_key() >= F.col("next")
    )
    matches = (
        purchases.join(truncated_products, "product_sk", "left_semi")
        .join(candidates.drop("pull"), "customer_sk")
        .join(tail_rules, ["product_sk", "place"])
    )
    affinities = candidates.union(matches.select("customer_sk", "place", _affinity()))
    affinity_totals = materialize(
        affinities.groupBy("customer_sk", "place").agg(F.sum("pull").alias("pull"))
    )
    return affinity_totals.join(top_rules, "place").select(
        *_PURCHASE_KEY, _score(share)
    )


def _score_by_rule_join(
    bought: DataFrame,
    customer_stats: DataFrame,
    popularity: DataFrame,
    rules: DataFrame,
    share: Column,
    count: int,
) -> DataFrame:
    """Score products by joining purchases to strong rules. Each customer's top scores are exact."""
    rules = rules.drop("shared_orders", "place")
    popular = _get_popularity_ranks(customer_stats, count).join(popularity, "place")
    tables = (bought.join(customer_stats, "customer_sk"), popular)
    purchases, popular = run_in_parallel(
        bought.sparkSession, [partial(materialize, table) for table in tables]
    )
    score_matches = partial(
        _score_unpurchased_products, popular=popular, bought=bought, share=share
    )

    # A customer's popular products score at least 2 ** floor on popularity alone. Affinity is a
    # weighted mean of confidences, so rules too weak to reach that score individually cannot reach
    # it combined. The strong rules therefore give a lower bound on each relevant score, and the
    # floor gives an upper bound.
    log_score_floor = F.floor(F.log2(F.min(share))).alias("floor")
    score_floors = materialize(popular.groupBy("customer_sk").agg(log_score_floor))
    lower_bounds = score_matches(
        _strong_matches(purchases.join(score_floors, "customer_sk"), rules, share)
    )
    full_window = _score_rank_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_bounds = lower_bounds.withColumn(
        "to_beat", F.zeroifnull(F.nth_value("score", count).over(full_window))
    )
    upper_bound = F.col("score") + F.greatest(F.pow(2, "floor") - share, F.lit(0))
    candidates = lower_bounds.join(score_floors, "customer_sk").filter(
        upper_bound >= F.col("to_beat")
    )
    candidates = materialize(
        candidates.select(*_PURCHASE_KEY).toDF("customer_sk", "companion")
    )

    matches = purchases.join(candidates, "customer_sk").join(
        rules, ["product_sk", "companion"]
    )
    return score_matches(matches).select(*_PURCHASE_KEY, "score")


def _build_association_rules(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Build product-to-``companion`` rules with their confidence and the companion's popularity."""
    rules = symmetrize_edges(pairs).withColumnsRenamed(
        {"node": "product_sk", "other": "companion"}
    )
    confidence = F.col("shared_orders") / (F.col("orders") + SHRINKAGE)
    return (
        rules.join(popularity, "product_sk")
        .select(
            "product_sk", "companion", "shared_orders", confidence.alias("confidence")
        )
        .join(popularity.withColumnRenamed("product_sk", "companion"), "companion")
    )


def _strong_matches(purchases: DataFrame, rules: DataFrame, share: Column) -> DataFrame:
    """Join each purchase to the rules that would score at least ``2 ** floor`` at full weight.

    Bucketing rules by power of two makes this an equi-join, which avoids pairing every buyer of a
    popular product with all of its rules.
    """
    level = F.floor(F.log2(share + AFFINITY_WEIGHT * F.col("confidence")))
    purchase_levels = purchases.withColumn(
        "level", F.explode(F.sequence("floor", F.lit(0)))
    )
    return purchase_levels.join(
        rules.withColumn("level", level), ["product_sk", "level"]
    )


def _score_unpurchased_products(
    matches: DataFrame, popular: DataFrame, bought: DataFrame, share: Column
) -> DataFrame:
    """Score each unpurchased product that is popular or is the consequent of a matched rule."""
    # Flag purchased products in the same aggregation to exclude them without an anti join.
    contributions = (
        matches.select("customer_sk", "companion", "orders", _affinity(), F.lit(False))
        .union(popular.select(*_PURCHASE_KEY, "orders", F.lit(0), F.lit(False)))
        .union(bought.select(*_PURCHASE_KEY, F.lit(0), F.lit(0), F.lit(True)))
        .toDF(*_PURCHASE_KEY, "orders", "pull", "owned")
    )
    aggregated = contributions.groupBy(*_PURCHASE_KEY).agg(
        F.max("orders"), F.sum("pull"), F.max("owned")
    )
    unpurchased = aggregated.toDF(*contributions.columns).filter("NOT owned")
    return unpurchased.select("*", _score(share))


def _get_popularity_ranks(customer_stats: DataFrame, count: int) -> DataFrame:
    """Return enough top popularity ranks per customer to cover ``count`` unpurchased products.

    A customer who has bought most of the catalogue needs most of the ranks, so ranks are generated
    in chunks spread across partitions.
    """
    max_rank = F.col("owned") + count
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    chunks = customer_stats.withColumn("start", chunk_starts).repartition(
        "customer_sk", "start"
    )
    ranks = F.sequence("start", F.least(F.col("start") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.select("customer_sk", F.explode(ranks).alias("place"))
