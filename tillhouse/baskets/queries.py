"""Market basket analysis queries over the tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import itemsets, network, pairs
from tillhouse.sources.warehouse import read_tables

_INPUT_TABLES = ("fact_sales", "dim_product")


def product_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs that share at least three orders, with confidence and lift."""
    return pairs.mine_association_rules(*read_tables(spark, location, *_INPUT_TABLES))


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Return itemsets of two to four products in at least five orders, as bundle candidates."""
    return itemsets.find_frequent_itemsets(
        *read_tables(spark, location, *_INPUT_TABLES)
    )


def product_affinity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group products connected, directly or transitively, by frequent co-purchases."""
    return network.find_affinity_groups(*read_tables(spark, location, *_INPUT_TABLES))


def product_centrality(spark: SparkSession, location: str) -> DataFrame:
    """Return the PageRank score of each product in the co-purchase graph."""
    return network.compute_pagerank(*read_tables(spark, location, *_INPUT_TABLES))
