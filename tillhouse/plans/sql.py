"""DuckDB reference queries for the expected output of each job. Used only by tests."""

from tillhouse.functions.sql import day_key, month_of, total
from tillhouse.operators.sql import (
    FACT_SUMMARY,
    IS_LOADABLE,
    IS_VALID,
    LINE_MARGIN,
    LOADABLE_LINES,
    ORDER_COLUMN_LIST,
    ORDER_PERIOD,
    OUTER_STAR,
    STAGED_DATES,
    STAGED_FEED,
    STAR,
    TYPED_FEED,
    summary_cells,
    first_lines,
)


def _next_key(key: str, table: str, order: str = "row_id") -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {order})"


def summary_after_load(loadable_sql: str) -> str:
    """Build SQL summarizing the loadable lines. Existing products keep their stored category."""
    lines_sql = (
        "(SELECT * EXCLUDE (category) FROM lines) JOIN categories USING (product_id)"
    )
    return f"""
    WITH lines AS {loadable_sql}, categories AS (
        SELECT product_id, category FROM dim_product
        UNION ALL SELECT product_id, category
        FROM {first_lines("lines", "product_id")} ANTI JOIN dim_product USING (product_id)
    )
    SELECT * FROM {summary_cells(lines_sql)}"""


REPLACED_STAGING = f"SELECT record_id AS row_id, {ORDER_COLUMN_LIST} FROM {STAGED_FEED}"

_BAD_COLUMNS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)"
    for name in ("order_date", "ship_date", "sales", "quantity", "profit")
)

QUARANTINED_RECORDS = f"""
SELECT record_id, delivery_date, bad_columns, order_id,
    order_date, ship_date, sales, quantity, profit
FROM order_feed JOIN (
    SELECT record_id, concat_ws(',', {_BAD_COLUMNS}) AS bad_columns
    FROM {TYPED_FEED} WHERE NOT {IS_VALID}
) USING (record_id)"""

LOADED_CUSTOMERS = f"""
SELECT customer_sk, customer_id, false AS is_new FROM dim_customer
UNION ALL SELECT {_next_key("customer_sk", "dim_customer")}, customer_id, true
FROM {first_lines(LOADABLE_LINES, "customer_id")} ANTI JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL"""

LOADED_PRODUCTS = f"""
SELECT product_sk, product_id, category, sub_category, false AS is_new FROM dim_product
UNION ALL SELECT {_next_key("product_sk", "dim_product")}, product_id, category, sub_category, true
FROM {first_lines(LOADABLE_LINES, "product_id")} ANTI JOIN dim_product USING (product_id)"""

LOADED_REGIONS = f"""
SELECT region_sk, region, state, false AS is_new FROM dim_region
UNION ALL SELECT {_next_key("region_sk", "dim_region")}, region, state, true
FROM {first_lines(LOADABLE_LINES, "region, state")} l
WHERE NOT EXISTS (FROM dim_region WHERE region = l.region AND state IS NOT DISTINCT FROM l.state)"""

ADDED_DATES = f"SELECT * FROM ({STAGED_DATES}) ANTI JOIN dim_date USING (full_date)"

LOADED_FACT = f"""
SELECT row_number() OVER (ORDER BY row_id) AS sale_sk, order_id, customer_sk, product_sk, region_sk,
    {day_key("order_date")} AS date_sk, order_date, ship_date, sales, quantity, discount, profit,
    profit_margin, order_month, order_year
FROM {LOADABLE_LINES} l
LEFT JOIN ({LOADED_CUSTOMERS}) USING (customer_id)
LEFT JOIN ({LOADED_PRODUCTS}) USING (product_id)
LEFT JOIN (SELECT region, state, max(region_sk) AS region_sk FROM ({LOADED_REGIONS}) GROUP BY ALL) r
    ON r.region = l.region AND r.state IS NOT DISTINCT FROM l.state"""

FIRST_LOADED_FACT = f"""
WITH dim_customer AS (FROM dim_customer LIMIT 0), dim_product AS (FROM dim_product LIMIT 0),
    dim_region AS (FROM dim_region LIMIT 0)
{LOADED_FACT}"""

MERGED_FACT = f"""
WITH staged AS ({LOADED_FACT})
SELECT s.* REPLACE (f.sale_sk AS sale_sk)
FROM staged s JOIN fact_sales f USING (order_id, product_sk)
UNION ALL SELECT * EXCLUDE (loaded_at), {LINE_MARGIN}, {ORDER_PERIOD}
FROM fact_sales ANTI JOIN staged USING (order_id, product_sk)
UNION ALL SELECT s.* REPLACE ({_next_key("sale_sk", "fact_sales", "s.sale_sk")} AS sale_sk)
FROM staged s ANTI JOIN fact_sales USING (order_id, product_sk)"""

LOAD_HISTORY = f"""
WITH staged AS {STAGED_FEED}, verdicts AS (
    SELECT delivery_date, count(record_id) AS staged_rows,
        staged_rows >= 100 AND 20 * (staged_rows - count(customer_id)) <= staged_rows
            AND count(*) FILTER (sales < 0) = 0 AS gate_passed
    FROM (SELECT DISTINCT delivery_date FROM order_feed) LEFT JOIN staged USING (delivery_date)
    GROUP BY delivery_date
), runs AS (
    SELECT *, max(delivery_date) FILTER (gate_passed) OVER (ORDER BY delivery_date) AS published
    FROM verdicts
), loaded AS (
    SELECT * EXCLUDE (delivery_date), delivery_date AS loaded_on FROM (
        FROM staged SEMI JOIN (FROM verdicts WHERE gate_passed) USING (delivery_date)
        QUALIFY record_id = min(record_id) OVER (PARTITION BY delivery_date, order_id, product_id)
    ) WHERE {IS_LOADABLE}
), days AS (SELECT DISTINCT loaded_on, unnest([order_date, ship_date]) AS day FROM loaded)
SELECT delivery_date, staged_rows, gate_passed,
    (SELECT count(*) FROM loaded WHERE loaded_on = published) AS fact_rows,
    (SELECT {total("sales")} FROM loaded WHERE loaded_on = published) AS fact_revenue,
    (SELECT count(DISTINCT customer_id) FROM loaded WHERE loaded_on <= published) AS customers,
    (SELECT count(DISTINCT product_id) FROM loaded WHERE loaded_on <= published) AS products,
    (SELECT count(DISTINCT (region, state)) FROM loaded WHERE loaded_on <= published) AS regions,
    (SELECT count(DISTINCT day) FROM days WHERE loaded_on <= published) AS dates
FROM runs ORDER BY delivery_date"""

_SUMMARY_KEY = "agg_date, region, category"

SALES_SUMMARY = f"SELECT row_number() OVER (ORDER BY {_SUMMARY_KEY}) AS agg_sk, * FROM {FACT_SUMMARY}"

UPSERTED_SUMMARY = f"""
WITH cells AS {FACT_SUMMARY}
SELECT agg_sk, cells.*, 'updated' AS action FROM cells JOIN prior_summary USING ({_SUMMARY_KEY})
UNION ALL SELECT * EXCLUDE (refreshed_at), 'kept' FROM prior_summary ANTI JOIN cells USING ({_SUMMARY_KEY})
UNION ALL SELECT {_next_key("agg_sk", "prior_summary", _SUMMARY_KEY)}, *, 'inserted'
FROM cells ANTI JOIN prior_summary USING ({_SUMMARY_KEY})"""

MERGED_LINES = f"""
WITH staged AS (
    SELECT row_id, order_id, product_id, order_date, sales, quantity, discount, profit
    FROM {LOADABLE_LINES}
), stored AS (
    SELECT sale_sk, order_id, product_id, order_date, sales, quantity, discount, profit
    FROM fact_sales LEFT JOIN dim_product USING (product_sk)
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN staged USING (order_id, product_id)
UNION ALL SELECT sale_sk, staged.* EXCLUDE (row_id), 'updated'
FROM staged JOIN stored USING (order_id, product_id)
UNION ALL SELECT {_next_key("sale_sk", "fact_sales")}, * EXCLUDE (row_id), 'inserted'
FROM staged ANTI JOIN stored USING (order_id, product_id)"""

STAR_EXTRACT = f"""
SELECT sale_sk, {ORDER_COLUMN_LIST}, year, quarter, is_weekend
FROM {STAR} LEFT JOIN dim_customer USING (customer_sk) LEFT JOIN dim_date USING (date_sk)"""

_REPORT_METRICS = f"""{total("sales")} AS revenue, {total("profit")} AS profit,
    count(DISTINCT order_id) AS orders FROM {OUTER_STAR}"""

REPORT_DATASETS = f"""
SELECT 'total' AS dataset, 'all' AS label, {_REPORT_METRICS} HAVING count(*) > 0
UNION ALL SELECT 'month', {month_of("order_date")}, {_REPORT_METRICS} GROUP BY ALL
UNION ALL SELECT 'category', category, {_REPORT_METRICS} GROUP BY ALL
UNION ALL SELECT 'region', region, {_REPORT_METRICS} GROUP BY ALL
UNION ALL (SELECT 'sub_category', sub_category, {_REPORT_METRICS} WHERE sub_category IS NOT NULL
           GROUP BY ALL ORDER BY revenue DESC, sub_category LIMIT 10)"""

STAGING_FROM_DATABASE = """
SELECT * EXCLUDE (ingested_at) REPLACE (CASE WHEN NOT isnan(discount) THEN discount END AS discount)
FROM stg_sales"""

FACT_FROM_DATABASE = "SELECT * EXCLUDE (ship_date, loaded_at) FROM fact_sales"

KEYED_FACT_FROM_DATABASE = """
SELECT sale_sk, order_id, c.customer_sk, p.product_sk, r.heir AS region_sk, d.date_sk,
    order_date, ship_date, sales, quantity, discount, profit,
    customer_id, product_id, category, sub_category, region, state, full_date
FROM fact_sales f
LEFT JOIN dim_customer c ON c.customer_sk = f.customer_sk
LEFT JOIN dim_product p ON p.product_sk = f.product_sk
LEFT JOIN dim_date d ON d.date_sk = f.date_sk
LEFT JOIN (
    SELECT *, if(state IS NULL, region_sk, max(region_sk) OVER (PARTITION BY region, state)) AS heir
    FROM dim_region
) r ON r.region_sk = f.region_sk"""


def _survivor_keys(table: str, key: str, *natural_key_columns: str) -> str:
    normalized_key = ", ".join(
        f"lower(trim({name}, ' '))" for name in natural_key_columns
    )
    return f"(SELECT {key}, min({key}) OVER (PARTITION BY {normalized_key}) AS kept FROM {table})"


CONSOLIDATED_FACT = f"""
SELECT sale_sk, order_id, coalesce(c.kept, f.customer_sk) AS customer_sk,
    coalesce(p.kept, f.product_sk) AS product_sk, coalesce(r.kept, f.region_sk) AS region_sk,
    order_date, sales, profit,
    (c.kept < f.customer_sk OR p.kept < f.product_sk OR r.kept < f.region_sk) IS TRUE AS rekeyed
FROM fact_sales f
LEFT JOIN {_survivor_keys("dim_customer", "customer_sk", "customer_id")} c USING (customer_sk)
LEFT JOIN {_survivor_keys("dim_product", "product_sk", "product_id")} p USING (product_sk)
LEFT JOIN {_survivor_keys("dim_region", "region_sk", "region", "state")} r USING (region_sk)"""


def _dashboard_query(phase: str, summary_sql: str, lines_sql: str) -> str:
    return f"""(
    WITH cells AS ({summary_sql})
    SELECT '{phase}' AS phase, 'daily' AS statement, agg_date, region AS label,
        total_sales AS revenue, total_profit AS profit, NULL::BIGINT AS orders
    FROM cells
    UNION ALL SELECT '{phase}', 'categories', NULL, category, {total("total_sales")}, NULL, NULL
    FROM cells GROUP BY category
    UNION ALL (
        SELECT '{phase}', 'customers', NULL, customer_id, {total("sales")} AS spent, NULL, count(*)
        FROM {lines_sql} WHERE customer_id IS NOT NULL
        GROUP BY customer_id ORDER BY spent DESC, customer_id LIMIT 20
    ))"""


SERVED_DASHBOARD = f"""
{_dashboard_query("stored", f"FROM {FACT_SUMMARY}", "fact_sales JOIN dim_customer USING (customer_sk)")}
UNION ALL {_dashboard_query("loaded", summary_after_load(LOADABLE_LINES), LOADABLE_LINES)}"""
