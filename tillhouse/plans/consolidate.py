"""Deduplication of dimension members, including case and whitespace variants."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.operators.dimensions import CUSTOMER, PRODUCT, REGION, Dimension
from tillhouse.plans.load import repartition_by_date, rebuild_summary
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse

NAMED_DIMENSIONS = (CUSTOMER, PRODUCT, REGION)


def consolidate(warehouse: Warehouse, load_time: datetime | None = None) -> int:
    """Deduplicate members by trimmed, lowercased natural key and return the number removed.

    The member with the lowest surrogate key is kept unchanged, and fact rows are remapped to it.
    The dimensions, fact table, summary and ``merged_members`` log are published atomically.
    """
    txn = warehouse.begin()
    with scratch_scope(txn.spark):
        fact, merge_logs = txn["fact_sales"], []
        for dimension in NAMED_DIMENSIONS:
            key, members = dimension.surrogate_key, txn[dimension.table]
            duplicates = materialize(_find_duplicate_members(members, dimension))
            txn.replace(dimension.table, members.join(duplicates, key, "left_anti"))
            remapped = fact.join(duplicates, key, "left").withColumn(
                key, F.coalesce("survivor_sk", key)
            )
            fact = remapped.drop("survivor_sk")
            merge_logs.append(
                duplicates.select(F.lit(dimension.table), key, "survivor_sk")
            )
        merged_members = reduce(DataFrame.union, merge_logs).toDF(
            "table_name", "removed_sk", "survivor_sk"
        )
        removed_count = txn.append("merged_members", merged_members)
        txn.replace("fact_sales", repartition_by_date(fact))
        rebuild_summary(txn, load_time or utc_now())
    txn.publish()
    return removed_count


def _find_duplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate's surrogate key to ``survivor_sk``, the lowest key in its group."""
    key = dimension.surrogate_key
    normalized_key = F.struct(
        *(_normalize_text(name).alias(name) for name in dimension.natural_key)
    )
    normalized_members = members.select(key, normalized_key.alias("spelling"))
    survivors = normalized_members.groupBy("spelling").agg(
        F.min(key).alias("survivor_sk")
    )
    key_mapping = normalized_members.join(survivors, "spelling").select(
        key, "survivor_sk"
    )
    return key_mapping.filter(F.col(key) != F.col("survivor_sk"))


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a column. The explicit collation makes the result locale-independent."""
    return F.collate(F.lower(F.collate(F.trim(column), "UNICODE")), "UTF8_BINARY")
