"""DuckDB reference queries for the reports. Used only by the tests."""

from tillhouse.functions.sql import exact, month_of, total
from tillhouse.operators.sql import FACT_SUMMARY, OUTER_STAR, STAR

_MONTH = month_of("order_date")
_REVENUE = f"{total('sales')} AS revenue"
_PROFIT = f"{total('profit')} AS profit"
_MARGIN = (
    f"coalesce({total('profit')} / nullif({total('sales')}, 0), 0) AS profit_margin"
)
_ORDERS = "count(DISTINCT order_id) AS orders"
_PRODUCT_LINES = "fact_sales JOIN dim_product USING (product_sk)"
_REGION_LINES = "fact_sales JOIN dim_region USING (region_sk)"

DATED_REGION_LINES = f"(FROM {_REGION_LINES} WHERE order_date IS NOT NULL)"
DATED_CUSTOMER_LINES = """
(FROM fact_sales JOIN dim_customer USING (customer_sk) WHERE order_date IS NOT NULL)"""


def _date_spine_sql(relation: str) -> str:
    date_series = "generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)"
    return f"(SELECT unnest({date_series})::DATE AS sales_date FROM {relation})"


DAILY_SERIES = f"""(
SELECT days.region, sales_date, coalesce(sum({exact("sales")}), 0) AS amount
FROM (FROM (SELECT DISTINCT region FROM {DATED_REGION_LINES}), {_date_spine_sql(DATED_REGION_LINES)}) days
LEFT JOIN {DATED_REGION_LINES} l ON l.region = days.region AND order_date = sales_date
GROUP BY ALL)"""

DAILY_REVENUE_BY_REGION = f"""
SELECT agg_date, region, total_sales, total_profit FROM {FACT_SUMMARY} ORDER BY agg_date"""

DAILY_TREND = f"""
SELECT agg_date, {total("total_sales")} AS revenue FROM {FACT_SUMMARY}
GROUP BY ALL ORDER BY agg_date"""

TOP_CATEGORIES = f"""
SELECT category, {total("total_sales")} AS revenue FROM {FACT_SUMMARY}
GROUP BY ALL ORDER BY revenue DESC, category"""

KPI_TOTALS = f"""
SELECT sum({exact("sales")})::DOUBLE AS total_sales, sum({exact("profit")})::DOUBLE AS total_profit,
    count(DISTINCT order_id) AS total_orders,
    sum({exact("discount")})::DOUBLE / count(*) AS avg_discount
FROM fact_sales"""

MONTHLY_TREND = f"""
SELECT {_MONTH} AS order_month, {_REVENUE}, {_PROFIT} FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY ALL ORDER BY order_month"""

CATEGORY_PERFORMANCE = (
    f"SELECT category, {_REVENUE}, {_PROFIT} FROM {_PRODUCT_LINES} GROUP BY ALL"
)

REGION_REVENUE = (
    f"SELECT region, {_REVENUE} FROM {_REGION_LINES} GROUP BY ALL ORDER BY region"
)

CUSTOMER_ORDERS = f"""
SELECT customer_id, count(*) AS orders, {total("sales")} AS total
FROM fact_sales JOIN dim_customer USING (customer_sk) GROUP BY ALL"""

TOP_CUSTOMERS = f"{CUSTOMER_ORDERS} ORDER BY total DESC, customer_id LIMIT 20"

TOP_PRODUCTS = f"""
SELECT product_id, category, sub_category, {_REVENUE} FROM {_PRODUCT_LINES}
GROUP BY ALL ORDER BY revenue DESC, product_id LIMIT 10"""

TOP_SUB_CATEGORIES = f"""
SELECT sub_category, {_REVENUE} FROM {_PRODUCT_LINES} WHERE sub_category IS NOT NULL
GROUP BY ALL ORDER BY revenue DESC, sub_category LIMIT 10"""

REVENUE_GROWTH = f"""
WITH months AS (
    SELECT region, date_trunc('month', order_date) AS start, {_REVENUE}
    FROM {DATED_REGION_LINES} GROUP BY ALL
)
SELECT m.region, {month_of("m.start")} AS order_month, m.revenue,
    p.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
    m.revenue / nullif(p.revenue, 0) - 1 AS month_growth,
    m.revenue / nullif(y.revenue, 0) - 1 AS year_growth
FROM months m
LEFT JOIN months p ON p.region = m.region AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.region = m.region AND y.start = m.start - INTERVAL 1 YEAR"""

ROLLING_REVENUE = f"""
SELECT region, sales_date, amount::DOUBLE AS revenue,
    (sum(amount) OVER one_week)::DOUBLE / count(*) OVER one_week AS avg_7d,
    (sum(amount) OVER four_weeks)::DOUBLE / count(*) OVER four_weeks AS avg_28d,
    (sum(amount) OVER (PARTITION BY region, year(sales_date) ORDER BY sales_date))::DOUBLE
        AS year_to_date
FROM {DAILY_SERIES}
WINDOW one_week AS (PARTITION BY region ORDER BY sales_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY region ORDER BY sales_date ROWS 27 PRECEDING)"""

REVENUE_ANOMALIES = f"""
WITH series AS {DAILY_SERIES}
SELECT d.region, d.sales_date, d.amount::DOUBLE AS revenue,
    sum(b.amount)::DOUBLE / 28 AS baseline_mean,
    (revenue - baseline_mean) / stddev_samp(b.amount) AS z_score
FROM series d JOIN series b ON b.region = d.region AND d.sales_date - b.sales_date BETWEEN 1 AND 28
GROUP BY d.region, d.sales_date, d.amount
HAVING count(*) = 28 AND count(DISTINCT b.amount) > 1 AND abs(z_score) > 3"""

WEEKDAY_PROFILE = f"""
SELECT year, quarter, day_name, is_weekend, {_REVENUE}, {_ORDERS},
    count(DISTINCT date_sk) AS trading_days, revenue / trading_days AS revenue_per_day
FROM fact_sales JOIN dim_date USING (date_sk) GROUP BY year, quarter, day_name, is_weekend"""

STATE_PERFORMANCE = f"""
SELECT *, revenue / nullif(sum({exact("revenue")}) OVER (PARTITION BY region), 0)::DOUBLE
        AS region_share,
    (rank() OVER (PARTITION BY region ORDER BY revenue DESC))::INTEGER AS region_rank
FROM (SELECT region, state, {_REVENUE}, {_PROFIT}, {_MARGIN}, {_ORDERS}
      FROM {_REGION_LINES} GROUP BY region, state)"""

SHIPPING_DELAY = f"""
SELECT region, {_MONTH} AS order_month, count(*) AS line_count,
    count(*) FILTER (delay < 0) AS early_lines, sum(delay)::DOUBLE / count(*) AS mean_days,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_days, max(delay) AS max_days
FROM (SELECT *, (ship_date - order_date)::INTEGER AS delay FROM {_REGION_LINES})
WHERE delay IS NOT NULL GROUP BY region, order_month"""

SHIPPING_BACKLOG = f"""
WITH lines AS (
    SELECT region, sales, order_date, coalesce(ship_date, 'infinity') AS ship_date
    FROM {_REGION_LINES} WHERE coalesce(ship_date, 'infinity') >= order_date
)
SELECT days.region, backlog_date, count(*) FILTER (order_date = backlog_date) AS ordered_lines,
    count(*) FILTER (ship_date = backlog_date) AS shipped_lines,
    count(*) FILTER (ship_date > backlog_date) AS open_lines,
    {total("sales", "ship_date > backlog_date")} AS open_revenue
FROM (SELECT DISTINCT region, unnest([order_date, ship_date]) AS backlog_date FROM lines) days
JOIN lines ON lines.region = days.region AND backlog_date BETWEEN order_date AND ship_date
WHERE isfinite(backlog_date) GROUP BY ALL"""

PRICE_VOLUME_BRIDGE = f"""
WITH sold AS (
    SELECT date_trunc('month', order_date) AS month, category, product_sk,
        sum({exact("sales")}) AS r, sum(quantity) AS q
    FROM {_PRODUCT_LINES} WHERE quantity > 0 AND order_date IS NOT NULL GROUP BY ALL
), before AS (SELECT * REPLACE (month + INTERVAL 1 YEAR AS month) FROM sold)
SELECT {month_of("month")} AS order_month, coalesce(a.category, b.category) AS category,
    {total("a.r")} AS previous_revenue, {total("b.r")} AS revenue,
    coalesce(fsum((b.q - a.q) * a.r / a.q), 0) AS volume_effect,
    coalesce(fsum((b.r * a.q - b.q * a.r) / a.q), 0) AS price_effect,
    {total("b.r", "a.q IS NULL")} AS gained_effect, {total("-a.r", "b.q IS NULL")} AS lost_effect
FROM before a FULL JOIN sold b USING (month, product_sk)
WHERE month BETWEEN (SELECT min(month) FROM before) AND (SELECT max(month) FROM sold)
GROUP BY ALL"""

SALES_CUBE = f"""
SELECT grouping(order_year, region, category)::INTEGER AS rollup_level,
    order_year, region, category,
    {_REVENUE}, {_PROFIT}, {_ORDERS}, count(DISTINCT customer_sk) AS customers
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM {OUTER_STAR})
GROUP BY CUBE (order_year, region, category) HAVING count(*) > 0"""

DISCOUNT_PROFITABILITY = f"""
SELECT category, CASE WHEN discount <= 0 THEN 'none' WHEN discount <= 0.1 THEN 'low'
        WHEN discount <= 0.3 THEN 'medium' ELSE 'high' END AS discount_band,
    count(*) AS line_count, {_REVENUE}, {_PROFIT}, {_MARGIN},
    count(*) FILTER (profit < 0) / count(*) AS loss_share
FROM {_PRODUCT_LINES} GROUP BY category, discount_band"""

TOP_PRODUCTS_BY_REGION = f"""
SELECT region, order_month,
    (row_number() OVER (PARTITION BY region, order_month
                        ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
    product_id, revenue
FROM (SELECT region, {_MONTH} AS order_month, product_id, {_REVENUE}
      FROM {STAR} WHERE order_date IS NOT NULL GROUP BY ALL)
QUALIFY product_rank <= 5"""

PRODUCT_ABC = f"""
SELECT product_id, amount::DOUBLE AS revenue, row_number() OVER best AS product_rank,
    (sum(amount) OVER best)::DOUBLE / (sum(amount) OVER ())::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (sum(amount) OVER best - amount) < 80 * sum(amount) OVER () THEN 'A'
        WHEN 100 * (sum(amount) OVER best - amount) < 95 * sum(amount) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum({exact("sales")}) AS amount FROM {_PRODUCT_LINES} GROUP BY ALL)
WHERE amount > 0 WINDOW best AS (ORDER BY amount DESC, product_id)"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
    {_ORDERS}, {total("sales")} AS spend
FROM {DATED_CUSTOMER_LINES} GROUP BY customer_id"""


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM = f"""
SELECT *, {_quintile_score_sql("recency_days DESC")} AS recency_score, {_quintile_score_sql("orders")} AS frequency_score,
    {_quintile_score_sql("spend")} AS spend_score
FROM ({CUSTOMER_PROFILES})"""

_WITH_FIRST_DATE = f"""
(SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date
 FROM {DATED_CUSTOMER_LINES})"""

COHORT_RETENTION = f"""
WITH cells AS (
    SELECT {month_of("first_date")} AS cohort_month,
        date_diff('month', first_date, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, {_REVENUE}
    FROM {_WITH_FIRST_DATE} GROUP BY ALL
)
SELECT cohort_month, c.months_since, c.active_customers, start.active_customers AS cohort_size,
    c.active_customers / start.active_customers AS retention, c.revenue
FROM cells c JOIN (FROM cells WHERE months_since = 0) start USING (cohort_month)"""

NEW_AND_RETURNING_REVENUE = f"""
SELECT {_MONTH} AS order_month, CASE WHEN customer_id IS NULL THEN 'unknown'
        WHEN order_date = first_date THEN 'new' ELSE 'returning' END AS purchase_type,
    {_REVENUE}, {_ORDERS}, count(DISTINCT customer_id) AS customers
FROM fact_sales
LEFT JOIN (SELECT sale_sk, customer_id, first_date FROM {_WITH_FIRST_DATE}) USING (sale_sk)
WHERE order_date IS NOT NULL GROUP BY ALL"""

PURCHASE_INTERVALS = f"""
SELECT customer_id, count(*) AS purchase_days, min(order_date) AS first_date,
    max(order_date) AS last_date, sum(gap)::DOUBLE / count(gap) AS mean_gap_days,
    median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days
FROM (SELECT *,
          order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM {DATED_CUSTOMER_LINES}))
GROUP BY customer_id"""

ACTIVE_CUSTOMERS = f"""
SELECT sales_date, count(DISTINCT customer_id) FILTER (order_date = sales_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (order_date > sales_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM {_date_spine_sql(DATED_CUSTOMER_LINES)}
LEFT JOIN {DATED_CUSTOMER_LINES} ON order_date BETWEEN sales_date - 29 AND sales_date
GROUP BY sales_date"""

RUNNING_SPEND = f"""
SELECT sale_sk, customer_sk, order_date, row_number() OVER lifetime AS line_seq,
    (sum({exact("sales")}) OVER lifetime)::DOUBLE AS spend_to_date,
    (sum({exact("sales")}) OVER recent)::DOUBLE AS spend_90d
FROM fact_sales WHERE customer_sk IS NOT NULL AND order_date IS NOT NULL
WINDOW lifetime AS (PARTITION BY customer_sk ORDER BY order_date, sale_sk),
    recent AS (PARTITION BY customer_sk ORDER BY order_date RANGE INTERVAL 89 DAY PRECEDING)"""

ORDER_BASKETS = f"""
SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date,
    count(*) AS line_count, count(DISTINCT product_sk) AS products,
    coalesce(sum(quantity), 0)::BIGINT AS units, {_REVENUE}, {_PROFIT}
FROM fact_sales GROUP BY order_id"""
