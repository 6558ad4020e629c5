"""DuckDB reference queries for the individual load steps. Used only by tests."""

from tillhouse.functions.sql import (
    as_date,
    as_number,
    as_quantity,
    day_key,
    exact,
    half_even_ratio,
    half_up_ratio,
    present,
)
from tillhouse.schemas import ORDER_COLUMNS

_PARSERS = {"string": present, "date": as_date, "double": as_number, "int": as_quantity}

ORDER_COLUMN_LIST = ", ".join(ORDER_COLUMNS)
TYPED_COLUMNS = ", ".join(
    f"{_PARSERS[data_type](name)} AS {name}"
    for name, data_type in ORDER_COLUMNS.items()
)
IS_VALID = """(order_date IS NOT NULL AND ship_date IS NOT NULL AND sales IS NOT NULL
    AND quantity IS NOT NULL AND profit IS NOT NULL)"""
IS_LOADABLE = "(order_id IS NOT NULL AND product_id IS NOT NULL AND region IS NOT NULL)"
HAS_MEASURES = "(sales IS NOT NULL AND profit IS NOT NULL)"
DEFAULTED_DISCOUNT = "CASE WHEN NOT isnan(discount) THEN discount ELSE 0 END"
LINE_MARGIN = half_even_ratio(exact("profit"), exact("sales"))
ORDER_PERIOD = (
    "month(order_date)::INTEGER AS order_month, year(order_date)::INTEGER AS order_year"
)

_MEAN_DISCOUNT = half_up_ratio(f"sum({exact('discount')})", "count(*)")
_SUMMED_MARGIN = half_up_ratio(f"sum({exact('profit')})", f"sum({exact('sales')})")
_WEEKDAY = (
    "(isodow(full_date) - 1)::INTEGER AS day_of_week, dayname(full_date) AS day_name"
)
_WEEKEND = "isodow(full_date) >= 6 AS is_weekend"
_CALENDAR = """week(full_date)::INTEGER AS week_of_year, month(full_date)::INTEGER AS month,
    strftime(full_date, '%b') AS month_name, quarter(full_date)::INTEGER AS quarter,
    year(full_date)::INTEGER AS year"""


def cleaned(staged: str) -> str:
    """Return SQL for the first valid row per order line in ``staged``, with derived columns."""
    return f"""(
    SELECT * REPLACE ({DEFAULTED_DISCOUNT} AS discount), {ORDER_PERIOD},
        {LINE_MARGIN} AS profit_margin
    FROM (SELECT row_id, {ORDER_COLUMN_LIST} FROM {staged} WHERE {HAS_MEASURES}
          QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_id) = 1))"""


def loadable(staged: str) -> str:
    return f"(FROM {cleaned(staged)} WHERE {IS_LOADABLE})"


def first_lines(lines: str, key: str) -> str:
    """Return SQL that deduplicates ``lines`` by ``key``, keeping the lowest ``row_id``."""
    return f"(FROM {lines} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1)"


def distinct_dates(lines: str) -> str:
    return f"""(
    SELECT DISTINCT full_date
    FROM (SELECT unnest([order_date, ship_date]) AS full_date FROM {lines})
    WHERE full_date IS NOT NULL)"""


def summary_cells(lines: str) -> str:
    """Return SQL that summarizes ``lines``, which must include region and category columns."""
    return f"""(
    SELECT order_date AS agg_date, region, category,
        round(sum({exact("sales")}), 2)::DOUBLE AS total_sales,
        round(sum({exact("profit")}), 2)::DOUBLE AS total_profit,
        count(DISTINCT order_id) AS total_orders,
        {_MEAN_DISCOUNT} AS avg_discount, {_SUMMED_MARGIN} AS profit_margin
    FROM {lines} WHERE order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY order_date, region, category)"""


TYPED_FEED = f"(SELECT record_id, delivery_date, {TYPED_COLUMNS} FROM order_feed)"
STAGED_FEED = f"(FROM {TYPED_FEED} WHERE {IS_VALID})"
LOADABLE_LINES = loadable("stg_sales")
STAR = (
    "fact_sales JOIN dim_region USING (region_sk) JOIN dim_product USING (product_sk)"
)
OUTER_STAR = STAR.replace("JOIN", "LEFT JOIN")
FACT_SUMMARY = summary_cells(STAR)


def lookup_dimension_keys(lines: str) -> str:
    """Return SQL that looks up the four dimension keys for each ``row_id`` in ``lines``."""
    return f"""
    SELECT row_id,
        (SELECT max(customer_sk) FROM dim_customer
         WHERE customer_id = l.customer_id) AS customer_sk,
        (SELECT max(product_sk) FROM dim_product WHERE product_id = l.product_id) AS product_sk,
        (SELECT max(region_sk) FROM dim_region
         WHERE region = l.region AND state IS NOT DISTINCT FROM l.state) AS region_sk,
        (SELECT max(date_sk) FROM dim_date WHERE full_date = l.order_date) AS date_sk
    FROM {lines} l"""


COERCED_DATES = f"SELECT record_id, order_date, ship_date FROM {TYPED_FEED}"

COERCED_NUMBERS = (
    f"SELECT record_id, sales, quantity, discount, profit FROM {TYPED_FEED}"
)

VALID_RECORDS = f"""
SELECT record_id, order_date, ship_date, sales, quantity, profit FROM {STAGED_FEED}"""

FEED_AS_STAGING = f"SELECT record_id AS row_id, {ORDER_COLUMN_LIST} FROM {STAGED_FEED}"

STAGING_ROWS = f"SELECT row_id, {ORDER_COLUMN_LIST}, ingested_at FROM stg_sales"

ROWS_WITH_MEASURES = f"""
SELECT row_id, order_id, product_id, sales, profit FROM stg_sales WHERE {HAS_MEASURES}"""

DEFAULTED_DISCOUNTS = f"SELECT row_id, {DEFAULTED_DISCOUNT} AS discount FROM stg_sales"

DEDUPLICATED_ROWS = f"""
SELECT row_id, {ORDER_COLUMN_LIST}, count(*) OVER line AS copies FROM stg_sales
WINDOW line AS (PARTITION BY order_id, product_id) QUALIFY row_id = min(row_id) OVER line"""

ORDER_PERIODS = f"SELECT row_id, order_date, {ORDER_PERIOD} FROM stg_sales"

LINE_MARGINS = f"""
SELECT row_id, sales, profit, {LINE_MARGIN} AS profit_margin FROM stg_sales WHERE {HAS_MEASURES}"""

CLEAN_SALES = f"SELECT * FROM {cleaned('stg_sales')}"

REJECTED_LINES = f"""
SELECT row_id, {ORDER_COLUMN_LIST},
    'missing ' || concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
        if(product_id IS NULL, 'product_id', NULL), if(region IS NULL, 'region', NULL))
        AS reject_reason
FROM {cleaned("stg_sales")} WHERE NOT {IS_LOADABLE}"""

STAMPED_ROWS = (
    "SELECT row_id, ingested_at, max(ingested_at) OVER () AS loaded_at FROM stg_sales"
)

ARRIVAL_NUMBERS = """
SELECT row_id, row_number() OVER (ORDER BY ingested_at, row_id) AS arrival_no FROM stg_sales"""

LOADABLE_LINE_KEYS = lookup_dimension_keys(LOADABLE_LINES)

STAGED_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY row_id) AS customer_sk, customer_id
FROM {first_lines(LOADABLE_LINES, "customer_id")} WHERE customer_id IS NOT NULL"""

STAGED_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY row_id) AS product_sk, product_id, category, sub_category
FROM {first_lines(LOADABLE_LINES, "product_id")}"""

STAGED_REGIONS = f"""
SELECT row_number() OVER (ORDER BY row_id) AS region_sk, region, state
FROM {first_lines(LOADABLE_LINES, "region, state")}"""

STAGED_DATES = f"""
SELECT {day_key("full_date")} AS date_sk, full_date, {_WEEKDAY}, {_CALENDAR}, {_WEEKEND}
FROM {distinct_dates(LOADABLE_LINES)}"""

UNSEEN_FEED_PRODUCTS = f"""
SELECT (SELECT coalesce(max(product_sk), 0) FROM dim_product) + row_number() OVER (ORDER BY row_id)
    AS product_sk, product_id, category, sub_category
FROM {first_lines(f"({FEED_AS_STAGING})", "product_id")} ANTI JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL"""

OBSERVED_DATES = f"SELECT full_date FROM {distinct_dates('stg_sales')}"

DATE_KEYS = f"""
SELECT row_id, {day_key("order_date")} AS order_date_sk, {day_key("ship_date")} AS ship_date_sk
FROM stg_sales"""

WEEKDAY_ATTRIBUTES = (
    f"SELECT full_date, {_WEEKDAY}, {_WEEKEND} FROM {distinct_dates('stg_sales')}"
)

CALENDAR_ATTRIBUTES = (
    f"SELECT full_date, {_CALENDAR} FROM {distinct_dates('stg_sales')}"
)

STAR_LINES = (
    f"SELECT sale_sk, order_date, region, category, product_id, sales FROM {STAR}"
)

CUSTOMER_LINES = """
SELECT sale_sk, order_id, customer_id, sales
FROM fact_sales JOIN dim_customer USING (customer_sk)"""

ORDER_MARGINS = f"""
SELECT order_id, {_SUMMED_MARGIN} AS profit_margin, {_MEAN_DISCOUNT} AS avg_discount
FROM fact_sales GROUP BY order_id"""
