"""New member detection and surrogate key lookup for the four insert-only dimensions.

Existing members are never updated (SCD Type 0), so a product keeps its original category.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, date_key, weekday_attributes
from tillhouse.operators.cleaning import keep_first
from tillhouse.operators.numbering import get_max_key, number_rows
from tillhouse.schemas import TABLES


@dataclass(frozen=True)
class Dimension:
    """A dimension derived from order lines, with surrogate keys assigned in first-seen order.

    The natural key consists of a non-null ``identifier`` and nullable ``qualifiers``, which are
    compared with null-safe equality. ``attributes`` are taken from the member's first line.
    """

    table: str
    surrogate_key: str
    identifier: str
    qualifiers: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()

    @property
    def natural_key(self) -> tuple[str, ...]:
        return (self.identifier, *self.qualifiers)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.surrogate_key, *self.natural_key, *self.attributes)

    def new_members(self, lines: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return the members in ``lines`` but not in ``dim_df``, numbered after its maximum key."""
        valid_lines = lines.filter(F.isnotnull(self.identifier))
        members = keep_first(
            valid_lines.select("row_id", *self.natural_key, *self.attributes),
            self.natural_key,
        )
        unmatched = members.join(self._keys(dim_df), self._same_member(), "left_anti")
        max_key = get_max_key(dim_df, self.surrogate_key)
        return number_rows(unmatched, ["row_id"], self.surrogate_key, max_key).select(
            *self.columns
        )

    def with_key(self, lines: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add the surrogate key to every line, or null if it has no match in ``dim_df``."""
        if self.qualifiers:
            # Database unique constraints treat nulls as distinct, so a migrated table can contain
            # duplicate members with a null qualifier. Use the latest surrogate key for each.
            latest_key = F.max(self.surrogate_key).alias(self.surrogate_key)
            dim_df = dim_df.groupBy(*self.natural_key).agg(latest_key)
        joined = lines.join(self._keys(dim_df), self._same_member(), "left")
        return joined.drop(*(f"stored_{name}" for name in self.natural_key))

    def _keys(self, dim_df: DataFrame) -> DataFrame:
        renamed = (F.col(name).alias(f"stored_{name}") for name in self.natural_key)
        return dim_df.select(self.surrogate_key, *renamed)

    def _same_member(self) -> list[Column]:
        return [
            F.col(self.identifier) == F.col(f"stored_{self.identifier}"),
            *(F.equal_null(name, f"stored_{name}") for name in self.qualifiers),
        ]


class DateDimension:
    """A dimension of observed order and ship dates. Gaps between dates are not filled."""

    table = "dim_date"
    surrogate_key = "date_sk"
    columns = tuple(TABLES["dim_date"].columns)

    def new_members(self, lines: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return the dates in ``lines`` but not in ``dim_df``, with their calendar attributes."""
        new_dates = get_observed_dates(lines).join(dim_df, "full_date", "left_anti")
        attributes = weekday_attributes("full_date") | calendar_attributes("full_date")
        return new_dates.withColumns(
            {"date_sk": date_key("full_date"), **attributes}
        ).select(*self.columns)

    def with_key(self, lines: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add the order date's key to every line, or null if the date is not in ``dim_df``."""
        keys = dim_df.select("date_sk", "full_date")
        return lines.join(keys, F.col("order_date") == F.col("full_date"), "left").drop(
            "full_date"
        )


CUSTOMER = Dimension("dim_customer", "customer_sk", "customer_id")
PRODUCT = Dimension(
    "dim_product", "product_sk", "product_id", attributes=("category", "sub_category")
)
REGION = Dimension("dim_region", "region_sk", "region", qualifiers=("state",))
DATE = DateDimension()
DIMENSIONS = (CUSTOMER, PRODUCT, REGION, DATE)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
FOREIGN_KEYS = tuple(dimension.surrogate_key for dimension in DIMENSIONS)


def get_observed_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct order and ship dates as ``full_date``, using a single scan."""
    dates = lines.select(
        F.explode(F.array("order_date", "ship_date")).alias("full_date")
    )
    return dates.filter(F.isnotnull("full_date")).distinct()


def with_dimension_keys(lines: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add all four surrogate keys without dropping or duplicating rows. ``lines`` may be a stream.

    The customer and product dimensions grow with the business, so they are joined without hints.
    Spark broadcasts them while they are small, and otherwise splits partitions skewed by a hot key,
    such as the walk-in customer.
    """
    for dimension in DIMENSIONS:
        lines = dimension.with_key(lines, tables[dimension.table])
    return lines
