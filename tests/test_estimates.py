"""Check approximate aggregates and samples against exact results, within their error bounds."""

import math

import pytest

from tests.comparison import connect
from tests.rows import values
from tillhouse.plans.queries import approx_distinct_rollup
from tillhouse.quality.queries import approx_heavy_keys
from tillhouse.quality.staging import find_skewed_keys
from tillhouse.reports import orders, queries
from tillhouse.reports.sql import DATED_REGION_LINES
from tillhouse.sources.warehouse import read_table


@pytest.fixture(params=["awkward", "large"])
def location(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_merged_daily_sketches_are_within_five_percent(spark, location):
    exact = connect(location).sql(f"""
        SELECT region, period, count(*), count(DISTINCT order_id), count(DISTINCT customer_sk)
        FROM (SELECT *, unnest([left(order_date::TEXT, 7), left(order_date::TEXT, 4), 'all']) period
              FROM {DATED_REGION_LINES})
        GROUP BY ALL ORDER BY ALL""")
    estimated = values(approx_distinct_rollup(spark, location))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, location):
    exact = connect(location).sql(f"""
        SELECT region, order_year, list(amount ORDER BY amount)
        FROM (SELECT region, year(order_date) order_year, order_id,
                  sum(sales::DECIMAL(18, 4))::DOUBLE amount
              FROM {DATED_REGION_LINES} GROUP BY ALL)
        GROUP BY ALL ORDER BY ALL""")
    estimated = values(queries.approx_order_percentiles(spark, location))
    for actual, (region, year, amounts) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        count = len(amounts)
        assert actual[:3] == (region, year, count)
        assert actual[3] <= actual[4] <= actual[5]
        for estimate, quantile in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_finds_all_skewed_keys_with_counts_within_tolerance(spark, location):
    connection = connect(location)
    [(total,)] = connection.sql("SELECT count(*) FROM stg_sales").fetchall()
    counts = connection.sql("""
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT customer_id, product_id, state FROM stg_sales) ON COLUMNS(*))
        GROUP BY ALL""")
    exact = {(name, value): count for name, value, count in counts.fetchall()}
    estimated = {
        (name, key): count
        for name, key, count in values(approx_heavy_keys(spark, location))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert exact[key] >= 0.005 * total
        assert abs(count - exact[key]) <= 0.002 * total + 1


def test_finds_skewed_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 205 = 1 THEN 'light' ELSE string(id) END key"
    )
    ((_, key, count),) = values(find_skewed_keys(keys_df, ["key"]))
    assert (key, count) == ("heavy", pytest.approx(4000, abs=800))


def test_sample_selects_whole_orders_uniformly_and_deterministically(spark, location):
    fact_df = read_table(spark, location, "fact_sales")
    lines = values(fact_df, "sale_sk", "order_id", "order_date")
    sampled = values(
        queries.order_sample(spark, location), "sale_sk", "order_id", "order_date"
    )
    sampled_orders = {order for _, order, _ in sampled}
    assert sampled == [line for line in lines if line[1] in sampled_orders]

    groups = {"all": {order for _, order, _ in lines}}
    for _, order, order_date in lines:
        groups.setdefault(order_date and order_date.year, set()).add(order)
    for group in groups.values():
        assert (
            abs(len(sampled_orders & group) - 0.05 * len(group))
            <= math.sqrt(len(group)) + 2
        )

    median_key = lines[len(lines) // 2][0]
    subset_sample_df = orders.sample_orders(
        fact_df.filter(fact_df.sale_sk < median_key).repartition(3)
    )
    assert values(subset_sample_df, "sale_sk") == [
        (key,) for key, _, _ in sampled if key < median_key
    ]
