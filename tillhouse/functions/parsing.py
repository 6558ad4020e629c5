"""Parse dates and numbers from strings. Missing or malformed values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and exports use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Date formats used by the outlets, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

_ISO_DATE = "yyyy-MM-dd"
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,18}+\.?+\d{0,18}+\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def without_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return ``text`` unchanged, or null if it exactly matches a missing-value token."""
    return F.when(~text.isin(*tokens), text)


def read_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` as a date using the first format that matches the entire string."""
    return F.coalesce(
        *[_parse_date_with_format(text, date_format) for date_format in formats]
    )


def read_number(text: Column) -> Column:
    """Parse a finite number. A plain cast would also accept ``12d``, ``inf`` and ``NaN``."""
    number = text.try_cast("double")
    is_finite = F.abs(number) < float("inf")
    # Fast path: most values match the plain pattern and cannot overflow, so skip the second cast.
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN) | (text.rlike(_NUMBER_PATTERN) & is_finite),
        number,
    )


def read_quantity(text: Column) -> Column:
    """Parse a number and truncate it toward zero; null if it overflows a 32-bit integer."""
    return read_number(text).try_cast("int")


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    # Spark handles parse failures with exceptions, which is slow, so check a regex first. Once the
    # format is validated, a cast parses ISO dates several times faster than a formatter.
    parsed = (
        text.try_cast("date")
        if date_format == _ISO_DATE
        else F.try_to_date(text, date_format)
    )
    return F.when(text.rlike(_date_format_to_regex(date_format)), parsed)


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches every string in ``date_format``."""
    regex_parts = []
    for token in re.finditer(r"'[^']*'|(.)\1*", date_format):
        field = token.group()
        if field == "yyyy":
            regex_parts.append(r"(?!0000)\d{4}")
        elif field[0] in "yMdHhms" and len(field) <= 2:
            regex_parts.append(rf"\d{{{len(field)},2}}")
        elif field[0].isalpha():
            regex_parts.append(".+")
        else:
            regex_parts.append(re.escape(field.strip("'")))
    return rf"^{''.join(regex_parts)}\z"
