"""From raw text records to typed order lines."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import MissingColumnsError
from tillhouse.functions import parsing
from tillhouse.schemas import ORDER_COLUMNS

DATE_COLUMNS = ("order_date", "ship_date")
NUMBER_COLUMNS = ("sales", "quantity", "discount", "profit")

# A record is corrupt unless all of these are readable. A bad discount is forgiven.
ESSENTIAL_COLUMNS = ("order_date", "ship_date", "sales", "quantity", "profit")


@dataclass(frozen=True)
class TextRules:
    """How a source writes its values. ``missing_text`` is staged for missing ids and names."""

    missing_tokens: tuple[str, ...] = parsing.MISSING_TOKENS
    date_formats: tuple[str, ...] = parsing.DATE_FORMATS
    missing_text: str | None = None


DEFAULT_RULES = TextRules()


def normalize_headers(records: DataFrame) -> DataFrame:
    """Lower-case the column names and turn each space into an underscore."""
    return records.toDF(*(name.lower().replace(" ", "_") for name in records.columns))


def require_columns(
    records: DataFrame, required: Iterable[str] = ORDER_COLUMNS
) -> DataFrame:
    """Pass ``records`` on, or raise ``MissingColumnsError`` naming the columns they lack."""
    absent = sorted(name for name in required if name not in records.columns)
    if absent:
        raise MissingColumnsError(f"The records lack {','.join(absent)}")
    return records


def nullify_missing(
    records: DataFrame, columns: Iterable[str], rules: TextRules = DEFAULT_RULES
) -> DataFrame:
    """Turn the missing-value marks in ``columns`` into nulls."""
    return records.withColumns(
        {
            name: parsing.without_missing(F.col(name), rules.missing_tokens)
            for name in columns
        }
    )


def parse_column(name: str, rules: TextRules = DEFAULT_RULES) -> Column:
    """An order column read from its text, null where that is missing or unreadable."""
    text = F.col(name)
    match ORDER_COLUMNS[name]:
        case "date":
            value = parsing.read_date(text, rules.date_formats)
        case "double":
            value = parsing.read_number(text)
        case "int":
            value = parsing.read_quantity(text)
        case _:
            present = parsing.without_missing(text, rules.missing_tokens)
            return F.coalesce(present, F.lit(rules.missing_text))
    # None of the usual marks is readable, but a source's own, such as -999, may be.
    own_marks = [
        token for token in rules.missing_tokens if token not in parsing.MISSING_TOKENS
    ]
    return F.when(~text.isin(own_marks), value) if own_marks else value


def coerce(
    records: DataFrame,
    columns: Iterable[str] = ORDER_COLUMNS,
    rules: TextRules = DEFAULT_RULES,
) -> DataFrame:
    """Give the order ``columns`` their staged types. No record is dropped."""
    values = {name: parse_column(name, rules) for name in columns}
    essential = [name for name in values if name in ESSENTIAL_COLUMNS]
    typed = records.withColumns(
        {name: values[name] for name in values if name not in essential}
    )
    if not essential:
        return typed
    # A filter on plain projections is pushed below them and parses every value a second time.
    # It stays above a generator.
    parsed_once = F.inline(
        F.array(F.struct(*(values[name].alias(name) for name in essential)))
    )
    others = [name for name in records.columns if name not in essential]
    return typed.select(*others, parsed_once).select(*records.columns)


def bad_columns() -> Column:
    """On typed records, the unreadable essential columns joined by commas; empty if sound."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in ESSENTIAL_COLUMNS)
    )


def drop_corrupt(typed: DataFrame) -> DataFrame:
    """Keep the typed records whose dates, sales, quantity and profit were all readable."""
    return typed.dropna(subset=list(ESSENTIAL_COLUMNS))


def parse_valid_lines(
    records: DataFrame, rules: TextRules = DEFAULT_RULES
) -> DataFrame:
    """Type text records with any spelling of the header and drop the corrupt ones."""
    return drop_corrupt(
        coerce(require_columns(normalize_headers(records)), rules=rules)
    )


def corrupt_records(records: DataFrame, rules: TextRules = DEFAULT_RULES) -> DataFrame:
    """The records that ``readable_lines`` drops, as delivered, with their ``bad_columns``."""
    both = records.select(F.struct("*").alias("delivered"), *ESSENTIAL_COLUMNS)
    judged = coerce(both, ESSENTIAL_COLUMNS, rules).withColumn(
        "bad_columns", bad_columns()
    )
    return judged.filter(F.col("bad_columns") != "").select(
        "delivered.*", "bad_columns"
    )
