from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.awkward_tables import INVALID_DATES, INVALID_NUMBERS
from tillhouse.functions import dates, money, parsing


def parse_all(spark, parser, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", parser(F.col("text"))).collect())


def make_amounts_df(spark, pairs):
    columns = (
        [float(value) for value in column] for column in zip(*pairs, strict=True)
    )
    return spark.createDataFrame(pa.table(list(columns), ["a", "b"]))


def expected_ratios(pairs, rounding):
    return [
        float((a / b).quantize(Decimal("0.0001"), rounding)) if b else 0.0
        for a, b in pairs
    ]


def make_rounding_tie_pairs():
    rng = Random(1)
    divisors = [
        0,
        32,
        -32,
        160,
        20_000,
        Decimal("0.0032"),
        Decimal("6.4"),
        Decimal("1234.5678"),
    ]
    return [
        (Decimal(rng.randint(-5000, 5000)).scaleb(-rng.randint(0, 4)), Decimal(divisor))
        for divisor in divisors
        for _ in range(200)
    ]


def test_dates_must_be_valid_and_in_a_supported_format(spark):
    expected = dict.fromkeys(INVALID_DATES) | {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 23:59:59": date(2024, 2, 29),
        "3/4/2025": date(2025, 3, 4),
        "03/04/2025": date(2025, 3, 4),
        "1500-03-01": date(1500, 3, 1),
    }
    assert parse_all(spark, parsing.read_date, expected) == expected


def test_custom_date_formats_are_tried_in_order(spark):
    formats = ["d.M.yyyy", "M.d.yyyy", "dd MMM yyyy", "yyyy-MM-dd'T'HH:mm"]
    expected = {
        "3.4.2025": date(2025, 4, 3),
        "3.14.2025": date(2025, 3, 14),
        "05 Nov 2025": date(2025, 11, 5),
        "2025-11-05T10:30": date(2025, 11, 5),
        "3x4x2025": None,
        "2025-11-05": None,
    }
    assert (
        parse_all(spark, lambda text: parsing.read_date(text, formats), expected)
        == expected
    )


def test_numbers_must_be_finite_and_in_decimal_or_scientific_notation(spark):
    expected = dict.fromkeys(INVALID_NUMBERS) | {
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
    }
    assert parse_all(spark, parsing.read_number, expected) == expected


def test_quantities_truncate_toward_zero_and_must_fit_int32(spark):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648.9": -(2**31),
        "-2147483649": None,
    }
    assert parse_all(spark, parsing.read_quantity, expected) == expected


def test_only_exact_missing_tokens_become_null(spark):
    expected = dict.fromkeys(parsing.MISSING_TOKENS) | {
        text: text for text in (" NA", "na", " ")
    }
    assert parse_all(spark, parsing.without_missing, expected) == expected


def test_money_sum_avoids_precision_loss_and_overflow(spark):
    rng = Random(2)
    amounts = [Decimal(rng.randint(-(10**12), 10**12)).scaleb(-4) for _ in range(2000)]
    amounts += [Decimal(10**15)] * 3
    df = make_amounts_df(spark, [(amount, amount) for amount in amounts]).repartition(5)
    assert df.agg(money.money_sum("a")).first()[0] == sum(amounts)


def test_line_margin_rounds_half_to_even(spark):
    pairs = [(Decimal(1), Decimal(32)), *make_rounding_tie_pairs()]
    margin = money.line_margin("a", "b")
    margins = [row[0] for row in make_amounts_df(spark, pairs).select(margin).collect()]
    assert margins[0] == 0.0312
    assert margins == expected_ratios(pairs, ROUND_HALF_EVEN)
    assert "-0.0" not in map(str, margins)


def test_summary_ratio_rounds_half_up_without_double_rounding(spark):
    just_below_tie = (Decimal("49999999.9999"), Decimal(10**12))
    pairs = [(Decimal(1), Decimal(32)), just_below_tie, *make_rounding_tie_pairs()]
    ratio = money.rounded_ratio(
        F.col("a").cast(money.MONEY), F.col("b").cast(money.MONEY)
    )
    ratios = [row[0] for row in make_amounts_df(spark, pairs).select(ratio).collect()]
    assert ratios[:2] == [0.0313, 0.0]
    assert ratios == expected_ratios(pairs, ROUND_HALF_UP)


def test_calendar_attributes_are_independent_of_session_time_zone(spark, configure):
    # Samoa skipped 30 December 2011.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [date(2011, 12, 20) + timedelta(days=offset) for offset in range(3400)]
    columns = [
        dates.date_key("day"),
        *dates.weekday_attributes("day").values(),
        *dates.calendar_attributes("day").values(),
        dates.month_label(dates.month_index("day")),
        dates.week_start("day"),
    ]
    rows = spark.createDataFrame(pa.table({"day": days})).select(*columns).collect()
    assert list(map(tuple, rows)) == [
        (
            int(f"{day:%Y%m%d}"),
            *(day.weekday(), f"{day:%A}", day.weekday() >= 5),
            *(
                day.isocalendar().week,
                day.month,
                f"{day:%b}",
                (day.month + 2) // 3,
                day.year,
            ),
            f"{day:%Y-%m}",
            day - timedelta(days=day.weekday()),
        )
        for day in days
    ]
