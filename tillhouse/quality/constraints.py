"""Not-null, unique, primary-key and foreign-key constraints, which file storage does not enforce.

Each row is expanded into one entry per constraint it could violate. Entries share the same schema
across all constraints and tables, so they can be counted in a single shuffle.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConstraintError
from tillhouse.schemas import Constraints, Unique
from tillhouse.scratch import materialize

_CONSTRAINT_VALUE_COLUMNS = ["table_name", "constraint_name", "claimed", "allowed"]


def find_violations(
    df: DataFrame, table_name: str, constraints: Constraints, row_key: str
) -> DataFrame:
    """Return ``table_name``, ``constraint_name`` and ``row_key`` per row and violated constraint.

    All rows with a duplicated unique key are reported, including the first occurrence.
    """
    entries_df = _extract_constraint_values(
        df, table_name, constraints, F.col(row_key).alias("row_key")
    )
    violations_df = (
        entries_df.groupBy(*_CONSTRAINT_VALUE_COLUMNS)
        .count()
        .filter(F.col("count") > F.col("allowed"))
    )
    violating_rows_df = entries_df.join(
        materialize(violations_df), _CONSTRAINT_VALUE_COLUMNS, "left_semi"
    )
    return violating_rows_df.select("table_name", "constraint_name", "row_key")


def count_violations(
    new_rows: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints],
    existing_rows: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count violations in the new rows per table and constraint, as ``cases``.

    Conflicts between new and existing rows count; violations involving only existing rows do not.
    """
    table_names = list(new_rows)
    entry_dfs = []
    numeric_key_dfs = []
    for is_new, tables in ((True, new_rows), (False, existing_rows or {})):
        for name, df in tables.items():
            table_constraints = constraints[name]
            is_new_col = F.lit(is_new).alias("is_new")
            key = table_constraints.primary_key
            # Every row has a surrogate key, so keep it numeric to reduce shuffle size.
            if [dict(df.dtypes)[column] for column in key] == ["bigint"]:
                numeric_key_dfs.append(
                    df.dropna(subset=key).select(
                        F.lit(table_names.index(name)), *key, is_new_col
                    )
                )
                table_constraints = replace(
                    table_constraints,
                    primary_key=(),
                    not_null=key + table_constraints.not_null,
                )
            entry_dfs.append(
                _extract_constraint_values(df, name, table_constraints, is_new_col)
            )
    count_exprs = [F.count("*").alias("count"), F.count_if("is_new").alias("new")]
    counts_df = (
        reduce(DataFrame.union, entry_dfs)
        .groupBy(*_CONSTRAINT_VALUE_COLUMNS)
        .agg(*count_exprs)
    )
    violations_df = counts_df.filter("count > allowed").select(
        "table_name", "constraint_name", "new"
    )
    if numeric_key_dfs:
        keys_df = reduce(DataFrame.union, numeric_key_dfs).toDF(
            "table", "key", "is_new"
        )
        duplicates_df = (
            keys_df.groupBy("table", "key").agg(*count_exprs).filter("count > 1")
        )
        table_name = F.lit(table_names)[F.col("table")]
        violations_df = violations_df.union(
            duplicates_df.select(table_name, F.lit("primary_key"), "new")
        )
    by_constraint = violations_df.filter("new > 0").groupBy(
        "table_name", "constraint_name"
    )
    return by_constraint.agg(F.sum("new").alias("cases"))


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct non-null (``key_column``, ``key_value``) pairs with no parent row.

    ``parents`` maps each integer foreign key column to a parent table with the same column name.
    """
    parent_keys_df = reduce(
        DataFrame.union,
        (_unpivot_keys(parent_df, [key]) for key, parent_df in parents.items()),
    )
    foreign_keys_df = _unpivot_keys(df, list(parents)).distinct()
    return foreign_keys_df.join(
        parent_keys_df, ["key_column", "key_value"], "left_anti"
    )


def find_orphan_rows(
    df: DataFrame, parents: Mapping[str, DataFrame], row_key: str
) -> DataFrame:
    """Return one row per input row and orphan key found by ``find_orphan_keys``.

    Orphan keys are usually rare, so finding them first avoids shuffling the table once per parent.
    """
    orphan_keys_df = materialize(find_orphan_keys(df, parents))
    foreign_keys_df = _unpivot_keys(df, list(parents), row_key)
    return foreign_keys_df.join(
        orphan_keys_df, orphan_keys_df.columns, "left_semi"
    ).select(*foreign_keys_df.columns)


def count_foreign_key_violations(
    df: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count distinct orphan keys per column, using the output schema of ``count_violations``."""
    constraint_name = F.concat("key_column", F.lit("_foreign_key")).alias(
        "constraint_name"
    )
    by_constraint = find_orphan_keys(df, parents).groupBy(
        F.lit(table_name).alias("table_name"), constraint_name
    )
    return by_constraint.agg(F.count("*").alias("cases"))


def require_no_violations(violations_df: DataFrame) -> None:
    """Raise ``ConstraintError`` if ``violations_df`` (one row per constraint) is not empty."""
    messages = sorted(
        f"{table}.{constraint_name} ({count})"
        for table, constraint_name, count in violations_df.collect()
    )
    if messages:
        raise ConstraintError(f"Broken constraints: {', '.join(messages)}")


def require_constraints(
    df: DataFrame, table_name: str, constraints: Constraints
) -> DataFrame:
    """Return ``df`` for writing, or raise ``ConstraintError`` listing all violated constraints."""
    require_no_violations(count_violations({table_name: df}, {table_name: constraints}))
    return df


def _extract_constraint_values(
    df: DataFrame, table_name: str, constraints: Constraints, tag_col: Column
) -> DataFrame:
    entries_df = df.select(
        F.lit(table_name).alias("table_name"),
        tag_col,
        F.inline(_row_constraint_entries(constraints)),
    )
    return entries_df.filter(F.isnotnull("claimed"))


@cache
def _row_constraint_entries(constraints: Constraints) -> Column:
    """Build a row's constraint entries, with an occurrence limit of 1 (unique) or 0 (not-null)."""

    def build_entry(name: str, value: Column, max_occurrences: int) -> Column:
        return F.struct(
            F.lit(name).alias("constraint_name"),
            value.cast("array<string>").alias("claimed"),
            F.lit(max_occurrences).alias("allowed"),
        )

    not_null = dict.fromkeys(constraints.primary_key + constraints.not_null)
    entries = [
        build_entry(f"{name}_not_null", F.when(F.isnull(name), F.array()), 0)
        for name in not_null
    ]
    pk_constraints = (
        (Unique("primary_key", constraints.primary_key),)
        if constraints.primary_key
        else ()
    )
    for constraint in pk_constraints + constraints.unique:
        key = F.array(*(F.col(name).cast("string") for name in constraint.columns))
        if not constraint.nulls_equal:
            key = F.when(
                reduce(lambda a, b: a & b, map(F.isnotnull, constraint.columns)), key
            )
        entries.append(build_entry(constraint.name, key, 1))
    if not entries:
        raise ValueError("There is no constraint to check")
    return F.array(*entries)


def _unpivot_keys(df: DataFrame, keys: list[str], *id_columns: str) -> DataFrame:
    return df.unpivot(list(id_columns), keys, "key_column", "key_value").dropna(
        subset="key_value"
    )
