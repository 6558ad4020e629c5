"""Cleaning and deduplication of staged rows before they are loaded into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_margin
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS
from tillhouse.scratch import materialize

# These columns must be non-null for a line to be loaded into the star schema.
IDENTIFYING_COLUMNS = ("order_id", "product_id", "region")


def clean(staged: DataFrame) -> DataFrame:
    """Deduplicate by order and product, fill missing discounts, and add period and margin.

    Rows with null measures are dropped first, so a later valid row is kept over an earlier invalid
    one.
    """
    return with_derived_columns(keep_first(filter_valid_rows(staged)))


def clean_low_shuffle(staged: DataFrame) -> DataFrame:
    """Return the same rows as ``clean``, with less shuffle for large tables with few duplicates.

    Duplicate keys are first detected by hash, and only their rows are sorted and grouped. A unique
    line with a hash collision takes the same path and is retained.
    """
    valid_rows = filter_valid_rows(staged)
    key_hash = F.xxhash64(*LINE_KEY)
    duplicate_hashes = (
        valid_rows.groupBy(key_hash.alias("line")).count().filter("count > 1")
    )
    duplicate_hashes, join_condition = materialize(
        duplicate_hashes.select("line")
    ), key_hash == F.col("line")
    unique_rows, possible_duplicates = (
        valid_rows.join(duplicate_hashes, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return with_derived_columns(unique_rows.union(keep_first(possible_duplicates)))


def filter_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the staged order lines with non-null sales and profit, including duplicates."""
    return drop_null_measures(staged.select("row_id", *ORDER_COLUMNS))


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Fill missing discounts and add the order period and profit margin columns."""
    return with_profit_margin(with_order_period(default_discount(lines)))


def find_duplicate_rows(lines: DataFrame) -> DataFrame:
    """Return the rows that ``keep_first`` drops. Pass few columns, since all may be shuffled."""
    line_key = F.struct(*LINE_KEY)
    key_stats = lines.groupBy(*LINE_KEY).agg(
        F.min("row_id").alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = key_stats.filter("rows > 1").select(
        line_key.alias("line"), "first"
    )
    is_duplicate = (line_key == F.col("line")) & (F.col("row_id") > F.col("first"))
    return lines.join(materialize(duplicate_keys), is_duplicate, "left_semi")


def drop_null_measures(lines: DataFrame) -> DataFrame:
    """Drop lines with null sales or profit."""
    return lines.filter(F.isnotnull("sales") & F.isnotnull("profit"))


def keep_first(
    rows: DataFrame,
    key: Sequence[str] = LINE_KEY,
    order: str = "row_id",
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order``. Null keys group together.

    ``count_as`` names an optional column for the group size. Using an aggregation reduces a hot key
    to one row per task before the shuffle, and also works on streaming DataFrames.
    """
    value_columns = [name for name in rows.columns if name not in key]
    counts = {count_as: F.count("*")} if count_as else {}
    first_rows = rows.groupBy(*key).agg(
        F.min_by(F.struct(*value_columns), order).alias("first"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return first_rows.select(*key, "first.*", *counts).select(*rows.columns, *counts)


def default_discount(lines: DataFrame) -> DataFrame:
    """Replace null or NaN discounts with 0."""
    return lines.fillna(0.0, ["discount"])


def with_order_period(lines: DataFrame) -> DataFrame:
    """Add ``order_month`` (1 to 12) and ``order_year``."""
    return lines.withColumns(
        {"order_month": F.month("order_date"), "order_year": F.year("order_date")}
    )


def with_profit_margin(lines: DataFrame) -> DataFrame:
    """Add the line's ``profit_margin``."""
    return lines.withColumn("profit_margin", line_margin("profit", "sales"))


def is_loadable() -> Column:
    """Return a predicate that checks for a non-null order ID, product ID and region."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in IDENTIFYING_COLUMNS))


def get_loadable_lines(staged: DataFrame) -> DataFrame:
    """Clean the staged rows and return those that can be loaded into the star schema."""
    return clean(staged).filter(is_loadable())


def rejected_lines(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned lines that cannot be loaded, each with its ``reject_reason``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in IDENTIFYING_COLUMNS)
    )
    reason = F.concat(F.lit("missing "), null_columns).alias("reject_reason")
    return cleaned.filter(~is_loadable()).select("row_id", *ORDER_COLUMNS, reason)
