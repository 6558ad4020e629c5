"""DuckDB reference queries for the data quality checks and audits. Used only by tests."""

from tillhouse.functions.sql import (
    as_date,
    as_number,
    as_quantity,
    exact,
    month_of,
    present,
    total,
)
from tillhouse.operators.sql import (
    HAS_MEASURES,
    IS_LOADABLE,
    IS_VALID,
    OUTER_STAR,
    TYPED_FEED,
)
from tillhouse.schemas import ORDER_COLUMNS

_CRITICAL_COLUMNS = ("sales", "profit", "order_date", "customer_id")
_NULL_FRACTIONS = [f"null_pct_{name}" for name in _CRITICAL_COLUMNS]


def _gate_metrics(source: str, by: str = "") -> str:
    """Build the gate metrics query. ``by`` is empty or a column name with a trailing comma."""
    null_fractions = ", ".join(
        f"count(*) FILTER ({name} IS NULL) / greatest(count(*), 1) AS null_pct_{name}"
        for name in _CRITICAL_COLUMNS
    )
    return f"""
    SELECT {by} total_rows, total_rows >= 100 AS row_count_ok, {", ".join(_NULL_FRACTIONS)},
        duplicate_groups, duplicate_groups = 0 AS duplicates_ok,
        negative_sales, negative_sales = 0 AS sales_ok,
        row_count_ok AND sales_ok AND greatest({", ".join(_NULL_FRACTIONS)}) <= 0.05 AS overall_pass
    FROM (SELECT {by} count(*) AS total_rows, {null_fractions},
              count(*) FILTER (copy = 2) AS duplicate_groups,
              count(*) FILTER (sales < 0) AS negative_sales
          FROM (SELECT *, row_number() OVER (PARTITION BY {by} order_id, product_id) AS copy
                FROM {source})
          GROUP BY ALL)"""


GATE_METRICS = _gate_metrics("stg_sales")

GATE_BY_DELIVERY = f"""
WITH measured AS ({_gate_metrics(f"{TYPED_FEED} WHERE {IS_VALID}", "delivery_date,")})
FROM measured
UNION ALL SELECT DISTINCT delivery_date, 0, false, 0, 0, 0, 0, 0, true, 0, true, false
FROM order_feed ANTI JOIN measured USING (delivery_date)"""

ROW_COUNT_CHECK = f"SELECT total_rows, row_count_ok FROM ({GATE_METRICS})"

NULL_FRACTIONS = f"SELECT {', '.join(_NULL_FRACTIONS)} FROM ({GATE_METRICS})"

DUPLICATE_CHECK = f"SELECT duplicate_groups, duplicates_ok FROM ({GATE_METRICS})"

NEGATIVE_SALES_CHECK = f"SELECT negative_sales, sales_ok FROM ({GATE_METRICS})"

_NULL_CHECKS = " ".join(
    f"UNION ALL SELECT '{name}', 'at most 5.0% null', {name}, if({name} <= 0.05, 'PASS', 'FAIL') "
    "FROM metrics"
    for name in _NULL_FRACTIONS
)

CHECK_RESULTS = f"""
WITH metrics AS ({GATE_METRICS})
SELECT 'row_count' AS check_name, 'at least 100 rows' AS rule, total_rows::DOUBLE AS result,
    if(row_count_ok, 'PASS', 'FAIL') AS status FROM metrics
{_NULL_CHECKS}
UNION ALL SELECT 'duplicate_groups', 'no order line twice', duplicate_groups,
    if(duplicates_ok, 'PASS', 'WARN') FROM metrics
UNION ALL SELECT 'negative_sales', 'no sales below 0', negative_sales,
    if(sales_ok, 'PASS', 'FAIL') FROM metrics
UNION ALL SELECT 'schema_match', 'all 13 order columns', count(*), if(count(*) = 13, 'PASS', 'FAIL')
    FROM (DESCRIBE stg_sales) WHERE column_name IN {tuple(ORDER_COLUMNS)}"""

_NULL_VIOLATIONS = " ".join(
    f"UNION ALL SELECT 'stg_sales', '{name}_not_null', row_id FROM stg_sales WHERE {name} IS NULL"
    for name in ("order_id", "product_id", "region", "category", "order_date")
)

KEY_VIOLATIONS = f"""
SELECT 'stg_sales' AS table_name, 'order_product_unique' AS constraint_name, row_id AS row_key
FROM stg_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id, product_id) > 1
{_NULL_VIOLATIONS}
UNION ALL SELECT 'dim_region', 'region_state_unique', region_sk FROM dim_region
QUALIFY count(*) OVER (PARTITION BY region, state) > 1"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT sale_sk, '{name}_sk' AS key_column, {name}_sk AS key_value
    FROM fact_sales ANTI JOIN dim_{name} USING ({name}_sk) WHERE {name}_sk IS NOT NULL"""
    for name in ("customer", "product", "region", "date")
)

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "stg_sales",
        "fact_sales",
        "dim_customer",
        "dim_product",
        "dim_region",
        "dim_date",
        "prior_summary",
    )
)

UNUSED_MEMBERS = """
SELECT 'dim_customer' AS table_name, customer_sk AS member_sk
FROM dim_customer ANTI JOIN fact_sales USING (customer_sk)
UNION ALL SELECT 'dim_product', product_sk FROM dim_product ANTI JOIN fact_sales USING (product_sk)
UNION ALL SELECT 'dim_region', region_sk FROM dim_region ANTI JOIN fact_sales USING (region_sk)
UNION ALL SELECT 'dim_date', date_sk FROM dim_date
WHERE NOT EXISTS (FROM fact_sales WHERE order_date = full_date)
    AND NOT EXISTS (FROM fact_sales WHERE ship_date = full_date)"""

SUMMARY_RECONCILIATION = f"""
WITH lines AS (
    SELECT *, {month_of("order_date")} AS order_month,
        order_date IS NULL OR region IS NULL OR category IS NULL AS omitted
    FROM {OUTER_STAR}
), cells AS (
    SELECT order_month, round(sum({exact("sales")}), 2) AS sales, count(DISTINCT order_id) AS orders
    FROM lines WHERE NOT omitted GROUP BY order_month, order_date, region, category
), summed AS (
    SELECT order_month, sum(sales) AS cell_sales, sum(orders) AS cell_orders FROM cells GROUP BY ALL
)
SELECT order_month, {total("sales")} AS fact_revenue, count(DISTINCT order_id) AS fact_orders,
    count(*) FILTER (omitted) AS omitted_lines, {total("sales", "omitted")} AS omitted_revenue,
    coalesce(any_value(cell_sales), 0)::DOUBLE AS summary_revenue,
    coalesce(any_value(cell_orders), 0)::BIGINT AS summary_orders
FROM lines LEFT JOIN summed USING (order_month) GROUP BY order_month"""

_FEED_VALUES = " UNION ALL ".join(
    f"""SELECT delivery_date, '{name}' AS column_name, {present(name)} AS text,
    {parse(name)} IS NOT NULL AS readable FROM order_feed"""
    for name, parse in (
        ("order_date", as_date),
        ("ship_date", as_date),
        ("sales", as_number),
        ("quantity", as_quantity),
        ("discount", as_number),
        ("profit", as_number),
    )
)

COERCION_PROFILE = f"""
SELECT delivery_date, column_name, count(*) FILTER (text IS NULL) AS missing_values,
    count(*) FILTER (readable) AS readable_values,
    count(text) FILTER (NOT readable) AS unreadable_values,
    first(text ORDER BY seen DESC, text) FILTER (text IS NOT NULL AND NOT readable)
        AS commonest_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY delivery_date, column_name, text) AS seen
      FROM ({_FEED_VALUES}))
GROUP BY delivery_date, column_name"""

ROW_RECONCILIATION = f"""
WITH records AS (
    SELECT delivery_date, sales, CASE
        WHEN NOT {IS_VALID} THEN 'corrupt'
        WHEN row_number() OVER (PARTITION BY delivery_date, {IS_VALID}, order_id, product_id
                                ORDER BY record_id) > 1 THEN 'duplicate'
        WHEN NOT {IS_LOADABLE} THEN 'rejected' ELSE 'fact' END AS fate
    FROM {TYPED_FEED}
)
SELECT delivery_date, count(*) AS raw_rows, count(*) FILTER (fate = 'corrupt') AS corrupt_rows,
    count(*) FILTER (fate <> 'corrupt') AS staged_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows,
    {total("sales", "fate <> 'corrupt'")} AS staged_revenue,
    {total("sales", "fate = 'fact'")} AS fact_revenue
FROM records GROUP BY delivery_date"""

DELIVERY_CHANGES = f"""
WITH lines AS (
    FROM {TYPED_FEED} WHERE {IS_VALID} AND order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY delivery_date, order_id, product_id)
), steps AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER (ORDER BY delivery_date) AS earlier
    FROM (SELECT DISTINCT delivery_date FROM order_feed) QUALIFY earlier IS NOT NULL
)
SELECT later AS delivery_date, order_id, product_id,
    CASE WHEN was.sales IS NULL THEN 'added' WHEN now.sales IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    was.sales AS old_sales, now.sales AS new_sales
FROM (FROM lines JOIN steps ON delivery_date = earlier) was
FULL JOIN (FROM lines JOIN steps ON delivery_date = later) now USING (later, order_id, product_id)
WHERE (was.sales, was.profit, was.quantity)
    IS DISTINCT FROM (now.sales, now.profit, now.quantity)"""

LATE_ARRIVALS = f"""
SELECT load_date, count(*) AS row_count, count(*) FILTER (delay > 7) AS late_rows,
    {total("sales", "delay > 7")} AS late_sales,
    count(DISTINCT order_date) FILTER (delay > 7) AS days_reopened,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, ingested_at::DATE AS load_date, load_date - order_date AS delay FROM stg_sales)
GROUP BY load_date"""

DUPLICATE_GROUPS = f"""
SELECT order_id, product_id, count(*) AS row_count,
    count(DISTINCT (sales + 0, quantity, profit + 0)) AS versions, any_value(kept) AS kept_row_id,
    {total("sales", "row_id IS DISTINCT FROM kept")} AS discarded_sales
FROM (SELECT *, min(row_id) FILTER {HAS_MEASURES} OVER (PARTITION BY order_id, product_id) AS kept
      FROM stg_sales)
GROUP BY order_id, product_id HAVING count(*) > 1"""

ORDER_CONFLICTS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_date) AS order_dates, count(DISTINCT region) AS regions
FROM stg_sales WHERE order_id IS NOT NULL
GROUP BY order_id HAVING greatest(customers, order_dates, regions) > 1"""

ATTRIBUTE_DRIFT = f"""
SELECT product_id, s.category, s.sub_category, p.category AS stored_category,
    p.sub_category AS stored_sub_category, count(*) AS row_count, min(row_id) AS first_row_id,
    {total("sales")} AS revenue
FROM stg_sales s JOIN dim_product p USING (product_id)
WHERE s.category IS NOT NULL AND s.sub_category IS NOT NULL
    AND (s.category IS DISTINCT FROM p.category OR s.sub_category IS DISTINCT FROM p.sub_category)
GROUP BY ALL"""

CATEGORY_HISTORY = """
WITH days AS (
    SELECT product_id, order_date, category, sub_category FROM stg_sales
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
        AND category IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY product_id, order_date, category, sub_category
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date
                               ORDER BY count(*) DESC, min(row_id)) = 1
), islands AS (
    SELECT *, lead(order_date) OVER by_day AS next_day, row_number() OVER by_day
        - row_number() OVER (PARTITION BY product_id, category, sub_category ORDER BY order_date)
        AS island
    FROM days WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT product_id, category, sub_category, min(order_date) AS valid_from,
    last(next_day ORDER BY order_date) AS valid_until
FROM islands GROUP BY product_id, category, sub_category, island"""


def _column_profile_sql(name: str, data_type: str) -> str:
    value = (
        f"CASE WHEN NOT isnan({name}) THEN {name} END"
        if data_type == "double"
        else name
    )
    length = "max(length(value))" if data_type == "string" else "NULL"
    return f"""
    SELECT '{name}' AS column_name,
        coalesce(sum(seen) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
        count(value) AS distinct_values,
        coalesce(max(seen) FILTER (value IS NOT NULL), 0) AS top_value_rows,
        {length}::INTEGER AS max_length
    FROM (SELECT {value} AS value, count(*) AS seen FROM stg_sales GROUP BY ALL)"""


STAGING_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*column) for column in ORDER_COLUMNS.items()
)
