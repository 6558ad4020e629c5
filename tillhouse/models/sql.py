"""DuckDB reference SQL for the closed-form margin regression. Used only in tests."""

DISCOUNT_MARGIN_REGRESSIONS = """
SELECT sub_category, count(*) AS line_count, regr_intercept(profit / sales, discount) AS intercept,
    regr_slope(profit / sales, discount) AS slope,
    CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM fact_sales JOIN dim_product USING (product_sk) WHERE sales > 0 AND sub_category IS NOT NULL
GROUP BY sub_category HAVING count(DISTINCT discount) > 1"""
