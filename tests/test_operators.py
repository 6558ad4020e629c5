from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import NOON, day, make_df, make_staging_row, values
from tillhouse.errors import MissingColumnsError
from tillhouse.operators import cleaning, coercion, numbering
from tillhouse.operators.dimensions import CUSTOMER
from tillhouse.operators.merge import upsert
from tillhouse.operators.summary import upsert_cells
from tillhouse.schemas import ORDER_COLUMNS


def test_parsing_normalizes_column_names(spark):
    record = {name: str(make_staging_row(1)[name]) for name in ORDER_COLUMNS} | {
        "state": "?"
    }
    raw_df = spark.range(1).withColumns(
        {name.title().replace("_", " "): F.lit(text) for name, text in record.items()}
    )
    rules = coercion.TextRules(missing_tokens=("?", "0.0"), missing_text="unknown")
    parsed_df = coercion.parse_valid_lines(raw_df, rules)
    assert values(parsed_df, "order_date", "state", "discount") == [
        (day(0), "unknown", None)
    ]
    with pytest.raises(MissingColumnsError, match="lack sales,sub_category$"):
        coercion.parse_valid_lines(raw_df.drop("Sales", "Sub Category"))


def test_cleaning_keeps_first_valid_duplicate_and_is_idempotent(spark):
    rows = [
        make_staging_row(3, order_id="O", sales=3.0),
        make_staging_row(1, order_id="O", profit=None),
        make_staging_row(2, order_id="O", sales=2.0, discount=float("nan")),
    ]
    cleaned_df = cleaning.clean(make_df(spark, "stg_sales", rows))
    assert values(cleaned_df, "row_id", "sales", "discount") == [(2, 2.0, 0.0)]
    assert values(cleaning.clean(cleaned_df)) == values(cleaned_df)


@pytest.mark.parametrize("size", [0, 1, 3, 1000])
def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large, size):
    df = spark.range(size).select(F.xxhash64("id").alias("key"))
    numbered = values(numbering.number_rows(df, ["key"], "number", after=2**40))
    assert [number - 2**40 for _, number in numbered] == list(range(1, size + 1))


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(500).withColumn(
        "amount", (F.col("id") - 100) * F.lit(Decimal("0.0001"))
    )
    running_df, grand_totals = numbering.with_running_totals(
        df, [F.desc("id")], {"sum": F.col("amount")}
    )
    _, amounts, sums = zip(*reversed(values(running_df)), strict=True)
    assert list(sums) == list(accumulate(amounts))
    assert grand_totals == {"sum": sum(amounts)}


def test_range_partition_balances_skewed_leading_key(spark, as_if_large):
    df = spark.range(8000).withColumn("customer", F.greatest("id", F.lit(7000)))
    sizes_df = (
        numbering.range_partition(df, ["customer", "id"])
        .groupBy(numbering.PARTITION_ID)
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 3000


def test_surrogate_key_lookup_uses_skew_join_for_hot_key(spark, configure, as_if_large):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    customer_id = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).cast("string")
    lines_df = spark.range(30_000, numPartitions=8).withColumn(
        "customer_id", customer_id
    )
    customers_df = spark.range(30_000).selectExpr(
        "id AS customer_sk", "string(id) AS customer_id"
    )
    joined_df = CUSTOMER.with_key(lines_df, customers_df)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_upsert_overwrites_with_source_nulls_and_is_idempotent(spark):
    target_df = spark.sql(
        "VALUES (1, 'a', 1), (2, 'a', 2), (7, 'b', 3), (4, NULL, 4) t(sk, id, value)"
    )
    source_df = spark.sql("VALUES ('a', NULL), ('z', 5), ('y', 6) t(id, value)")
    options = {"match_on": ["id"], "surrogate_key": "sk", "order": ["value"]}
    merged_df = upsert(target_df, source_df, **options)
    assert values(merged_df) == [
        (1, "a", None, "updated"),
        (2, "a", None, "updated"),
        (4, None, 4, "kept"),
        (7, "b", 3, "kept"),
        (8, "z", 5, "inserted"),
        (9, "y", 6, "inserted"),
    ]
    rerun_df = upsert(merged_df.drop("action"), source_df, **options)
    assert values(rerun_df.drop("action")) == values(merged_df.drop("action"))


def test_only_upserted_summary_rows_get_new_refresh_timestamp(spark):
    def make_key(offset):
        return {"agg_date": day(offset), "region": "West", "category": "Tools"}

    target_rows = [make_key(n) | {"agg_sk": n, "refreshed_at": NOON} for n in (1, 2)]
    source_df = make_df(spark, "agg_sales_summary", [make_key(2), make_key(3)]).drop(
        "agg_sk", "refreshed_at"
    )
    load_time = NOON.replace(year=2030)
    merged_df = upsert_cells(
        make_df(spark, "agg_sales_summary", target_rows), source_df, load_time
    )
    assert values(merged_df, "agg_sk", "refreshed_at") == [
        (1, NOON),
        (2, load_time),
        (3, load_time),
    ]
