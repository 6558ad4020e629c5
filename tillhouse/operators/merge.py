"""Upserts on tables with surrogate keys. Parquet has no MERGE, so the result is a new table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import get_max_key, number_rows
from tillhouse.scratch import materialize


def upsert(
    target: DataFrame,
    source: DataFrame,
    *,
    match_on: Sequence[str],
    surrogate_key: str,
    order: Sequence[str],
    last_key: int | None = None,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result with an ``action`` column.

    ``source`` must be unique on ``match_on``. The actions are:

    - ``updated``: a matched row keeps its key and takes all source values, including nulls.
    - ``kept``: an unmatched target row is unchanged. Null join keys never match.
    - ``inserted``: unmatched source rows get sequential keys, sorted by ``order``, after the
      target's maximum key. Pass ``last_key`` if ``target`` is only a subset of its table.

    If ``source`` is already materialized and the matching target rows are known, pass those rows
    as ``matches`` to skip both steps.

    Uses a left join and an anti join instead of a full outer join, for which Spark can neither
    broadcast a side nor split skewed partitions.
    """
    match_on = list(match_on)
    value_columns = [
        name for name in target.columns if name not in (*match_on, surrogate_key)
    ]
    if matches is None:
        source = materialize(source)
        matches = target.join(source, match_on, "left_semi")

    # Join only matched rows to the target, so a batch of mostly inserts does not shuffle it.
    matched_keys = materialize(matches.select(*match_on).distinct())
    updates = materialize(
        source.join(matched_keys, match_on, "left_semi").select(
            *match_on, *value_columns
        )
    )
    updates = updates.select(*match_on, F.struct(*value_columns).alias("update"))
    update = F.col("update")
    is_matched = F.isnotnull("update")
    merge_exprs = {
        name: F.when(is_matched, update[name]).otherwise(F.col(name))
        for name in value_columns
    }
    merge_exprs["action"] = F.when(is_matched, "updated").otherwise("kept")
    existing = target.join(updates, match_on, "left").withColumns(merge_exprs)

    last_key = get_max_key(target, surrogate_key) if last_key is None else last_key
    inserted = number_rows(
        source.join(matched_keys, match_on, "left_anti"), order, surrogate_key, last_key
    )
    return existing.select(*target.columns, "action").union(
        inserted.select(*target.columns, F.lit("inserted"))
    )
