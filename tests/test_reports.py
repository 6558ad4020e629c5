"""Test reports on small datasets against hand-calculated results."""

from datetime import date

from tests.rows import day, fact_rows, make_df, values
from tillhouse.reports import products, regions


def test_line_with_null_ship_date_stays_in_backlog(spark):
    lines = [
        {"sales": 7.0, "ship_date": None},
        {"sales": 10.0, "ship_date": day(2)},
        {"sales": 99.0, "ship_date": day(-1)},
        {"sales": 99.0, "order_date": None},
    ]
    region_df = make_df(spark, "dim_region", [{"region_sk": 1, "region": "West"}])
    backlog_df = regions.compute_shipping_backlog(
        make_df(spark, "fact_sales", fact_rows(lines)), region_df
    )
    assert values(backlog_df) == [
        ("West", day(0), 2, 0, 2, 17.0),
        ("West", day(2), 0, 1, 1, 7.0),
    ]


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark):
    product_sales = [
        (2023, 1, 10, 100.0),
        (2024, 1, 12, 132.0),
        (2023, 2, 1, 30.0),
        (2024, 3, 5, 45.0),
    ]
    lines = [
        {
            "order_date": date(year, 3, 9),
            "product_sk": key,
            "quantity": quantity,
            "sales": sales,
        }
        for year, key, quantity, sales in [*product_sales, (2024, 2, 0, 500.0)]
    ]
    product_df = make_df(
        spark, "dim_product", [{"product_sk": key} for key in (1, 2, 3)]
    )
    bridge_df = products.compute_revenue_bridge(
        make_df(spark, "fact_sales", fact_rows(lines)), product_df
    )
    assert values(bridge_df) == [
        ("2024-03", None, 130.0, 177.0, 20.0, 12.0, 45.0, -30.0)
    ]
