"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles but represent decimals with a scale of 4. A floating-point sum would
depend on row order, and could round to a different cent as a result.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY = "decimal(24, 4)"
_UNIT = Decimal("0.0001")
_SCALE_FACTOR = 10_000


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the exact decimal sum of an amount, per group or ``over`` a window; null if empty.

    The integer part and the ten-thousandths are summed as two 64-bit integers. This is about ten
    times faster than summing decimals, and overflows only beyond 9e18.
    """
    amount = _to_column(amount)
    int_part = amount.cast("bigint")
    sums = [
        F.sum(int_part),
        F.sum(F.rint((amount - int_part) * _SCALE_FACTOR).cast("bigint")),
    ]
    int_sum, frac_sum = sums if over is None else [total.over(over) for total in sums]
    return (int_sum + frac_sum * F.lit(_UNIT)).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Return the exact sum cast to double for reporting, or 0 if there are no values."""
    return F.coalesce(money_sum(amount).cast("double"), F.lit(0.0))


def to_cents(amount: Column | str) -> Column:
    """Round a decimal to two places, with ties away from zero."""
    return F.round(amount, 2)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two decimals and round to four places, with ties away from zero.

    Returns 0 if the denominator is 0. Decimal division does its own rounding, which can turn a
    near-tie into a tie. Truncating the quotient to five places avoids this double rounding.
    """
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    truncated = F.call_function(
        "div", numerator * (10 * _SCALE_FACTOR), denominator
    ) * F.lit(_UNIT / 10)
    return F.when(denominator == 0, 0.0).otherwise(F.round(truncated, 4).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def line_margin(profit_col: str, sales_col: str) -> Column:
    """Return a line item's profit / sales, rounded half-even to four places; 0 if sales is 0."""
    return F.expr(line_margin_sql(profit_col, sales_col))


def line_margin_sql(profit_col: str, sales_col: str) -> str:
    """Return ``line_margin`` as a Spark SQL expression, for use in views.

    Both operands are scaled to integers first. Their floating-point quotient is then a tie if and
    only if the exact quotient is, for any profit under 45 million per line item.
    """
    scaled_profit, scaled_sales = (
        f"rint({name} * {_SCALE_FACTOR})" for name in (profit_col, sales_col)
    )
    margin = (
        f"rint({scaled_profit} * {_SCALE_FACTOR} / {scaled_sales}) / {_SCALE_FACTOR}"
    )
    # A tiny loss rounds to -0.0; adding zero normalizes it to 0.0.
    return f"CASE WHEN {scaled_sales} = 0 THEN 0D ELSE {margin} + 0D END"
