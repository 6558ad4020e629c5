"""DuckDB batch queries for the expected final state of each streaming job. Used only in tests."""

from tillhouse.functions.sql import total
from tillhouse.operators.sql import (
    DEFAULTED_DISCOUNT,
    FACT_SUMMARY,
    HAS_MEASURES,
    IS_VALID,
    LOADABLE_LINES,
    STAGED_FEED,
    TYPED_FEED,
    lookup_dimension_keys,
)
from tillhouse.plans.sql import summary_after_load

STAGED_RECORDS = f"SELECT * FROM {STAGED_FEED}"

ROWS_WITH_DIMENSION_KEYS = lookup_dimension_keys("stg_sales")

DEDUPLICATED_LINES = f"""
SELECT order_id, product_id, row_id, order_date, customer_id, sales, quantity,
    {DEFAULTED_DISCOUNT} AS discount, profit, count(*) OVER line AS copies
FROM stg_sales WHERE {HAS_MEASURES}
WINDOW line AS (PARTITION BY order_id, product_id) QUALIFY row_id = min(row_id) OVER line"""

QUALITY_GATE_RESULTS = f"""
SELECT delivery_date, count(*) AS raw_rows, count(*) FILTER (sound) AS total_rows,
    count(*) FILTER (sound AND customer_id IS NULL) / greatest(total_rows, 1)
        AS null_pct_customer_id,
    count(*) FILTER (sound AND sales < 0) AS negative_sales,
    total_rows >= 100 AND null_pct_customer_id <= 0.05 AND negative_sales = 0 AS overall_pass
FROM (SELECT *, {IS_VALID} AS sound FROM {TYPED_FEED}) GROUP BY delivery_date"""

WEEKLY_REVENUE = f"""
SELECT date_trunc('week', order_date)::DATE AS week_start, region,
    count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    {total("sales", "NOT late")} AS on_time_revenue, {total("sales", "late")} AS late_revenue
FROM (SELECT *, ingested_at::DATE - order_date > 7 AS late FROM stg_sales)
WHERE order_date IS NOT NULL AND sales IS NOT NULL GROUP BY ALL"""

CUSTOMER_SESSIONS = f"""
WITH purchases AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM stg_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
)
SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
    count(*) AS row_count, {total("sales")} AS revenue
FROM (SELECT *,
          count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
      FROM purchases)
GROUP BY customer_id, spell"""

UPDATED_CUSTOMER_DIMENSION = """
SELECT customer_id, customer_sk, false AS is_new FROM dim_customer
UNION ALL SELECT customer_id, (SELECT coalesce(max(customer_sk), 0) FROM dim_customer)
    + row_number() OVER (ORDER BY min(row_id)), true
FROM stg_sales ANTI JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

SUMMARY_OF_FACT = f"SELECT * FROM {FACT_SUMMARY}"

STAGING_SUMMARY = summary_after_load(LOADABLE_LINES)
