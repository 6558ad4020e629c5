"""Global row numbers and running totals without an unpartitioned window.

An unpartitioned window sends every row to one task. Instead, the rows are range-partitioned, sorted
and materialized. Each partition is then processed independently, and needs only a single offset to
account for the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, materialize_with_metrics

Number = int | Decimal

PARTITION_ID = "_slice"
_POSITION = "_position"
_ALONE = "_alone"


def range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Materialize ``rows`` with a ``PARTITION_ID`` column that increases with ``order``.

    If ``order`` is unique, partitions are balanced even when its leading columns are skewed.
    Partition bounds are sampled, so the result is materialized to keep them stable.
    """
    return materialize(_partition_and_sort(rows, order))


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    after: int = 0,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` as ``name``. ``order`` must be unique.

    ``excluded_keys`` holds the ``order`` columns of a subset of ``rows`` to exclude. It shares the
    range-partitioning shuffle, whereas an anti join would need an extra one.
    """
    partitioned, offsets = _materialize_with_offsets(
        _partition_and_sort(rows, order, excluded_keys), {"rows": F.lit(1)}
    )
    # The low 33 bits of a monotonically increasing id hold the row's index within its partition.
    local_index = F.col(_POSITION).bitwiseAND(2**33 - 1)
    row_number = (
        local_index + _lookup_by_partition(offsets["rows"], "bigint") + (after + 1)
    )
    return partitioned.withColumn(name, row_number).drop(PARTITION_ID, _POSITION)


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Number]]:
    """Add an inclusive running total for each of ``amounts``, and also return the grand totals.

    ``order`` must be unique, and the amounts must be non-null integers or decimals.
    """
    amount_cols = {name: F.col(name) for name in amounts}
    partitioned, offsets = _materialize_with_offsets(
        _partition_and_sort(rows.withColumns(dict(amounts)), order), amount_cols
    )
    running_window = (
        Window.partitionBy(PARTITION_ID)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
    )
    types = dict(local_totals.dtypes)
    running_totals = {
        name: amount_cols[name] + _lookup_by_partition(offsets[name], types[name])
        for name in amounts
    }
    grand_totals = {name: totals[-1] for name, totals in offsets.items()}
    return (
        local_totals.withColumns(running_totals).drop(PARTITION_ID, _POSITION),
        grand_totals,
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    max_row = rows.select(key).orderBy(F.desc(key)).first()
    return max_row[key] if max_row else 0


def _partition_and_sort(
    rows: DataFrame,
    order: Sequence[Column | str],
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    if excluded_keys is None:
        partitioned = rows.repartitionByRange(*order)
    else:
        combined = rows.unionByName(
            excluded_keys, allowMissingColumns=True
        ).repartitionByRange(*order)
        is_unique = F.count("*").over(Window.partitionBy(*order)) == 1
        partitioned = (
            combined.withColumn(_ALONE, is_unique).filter(F.col(_ALONE)).drop(_ALONE)
        )
    return partitioned.sortWithinPartitions(*order).withColumns(
        {
            PARTITION_ID: F.spark_partition_id(),
            _POSITION: F.monotonically_increasing_id(),
        }
    )


def _materialize_with_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, list[Number]]]:
    """Return the materialized rows and each amount's partition offsets, ending with its total."""
    sums = {name: F.zeroifnull(F.sum(amount)) for name, amount in amounts.items()}
    partitioned, metrics = materialize_with_metrics(
        partitioned, last_slice=F.max(PARTITION_ID), **sums
    )
    partition_ids = range((metrics["last_slice"] or 0) + 1)
    if len(partition_ids) == 1:
        totals_by_partition = {0: metrics}
    else:
        totals_df = partitioned.groupBy(PARTITION_ID).agg(
            *(total.alias(name) for name, total in sums.items())
        )
        totals_by_partition = {row[PARTITION_ID]: row for row in totals_df.collect()}
    ordered_totals = [
        totals_by_partition.get(index, dict.fromkeys(amounts, 0))
        for index in partition_ids
    ]
    return partitioned, {
        name: list(accumulate((totals[name] for totals in ordered_totals), initial=0))
        for name in amounts
    }


def _lookup_by_partition(values: Sequence[Number], data_type: str) -> Column:
    """Index ``values`` by partition id, via one string that constant-folds to an array literal."""
    values_array = F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{data_type}>"
    )
    return F.get(values_array, F.col(PARTITION_ID))
