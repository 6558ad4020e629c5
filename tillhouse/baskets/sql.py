"""Brute-force DuckDB reference queries for market basket analysis. Used only by tests."""

_BASKET_CTES = """
items AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_sk)
), support AS MATERIALIZED (
    SELECT product_id, count(*) AS orders FROM items GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS shared_orders,
        any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b
    FROM (FROM items JOIN support USING (product_id)) x
    JOIN (FROM items JOIN support USING (product_id)) y USING (order_id)
    WHERE x.product_id <> y.product_id GROUP BY ALL
)"""

PRODUCT_PAIRS = f"""
WITH {_BASKET_CTES}
SELECT *, shared_orders / orders_a AS confidence_a, shared_orders / orders_b AS confidence_b,
    shared_orders * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM pairs WHERE product_a < product_b AND shared_orders >= 3"""

_ITEMSET_CTES = ", ".join(
    f"""sets_of_{size} AS (
    SELECT order_id, list_append(smaller.ids, product_id) AS ids
    FROM sets_of_{size - 1} smaller JOIN items USING (order_id) WHERE product_id > smaller.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY smaller.ids, product_id) >= 5)"""
    for size in (2, 3, 4)
)

FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKET_CTES}, sets_of_1 AS (SELECT order_id, [product_id] AS ids FROM items), {_ITEMSET_CTES}
SELECT ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, ids[4] AS product_4,
    len(ids)::INTEGER AS set_size, count(*) AS orders
FROM (FROM sets_of_2 UNION ALL FROM sets_of_3 UNION ALL FROM sets_of_4) GROUP BY ids"""

AFFINITY_GROUPS = f"""
WITH RECURSIVE {_BASKET_CTES}, links AS MATERIALIZED (
    FROM pairs
    WHERE shared_orders >= 2 AND 20 * shared_orders >= orders_a + orders_b - shared_orders
), reached AS (
    SELECT product_id, product_id AS origin FROM support
    UNION SELECT product_b, origin FROM reached JOIN links ON product_a = product_id
    WHERE origin < product_b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {_BASKET_CTES}, links AS MATERIALIZED (
    SELECT product_a, product_b,
        shared_orders / sum(shared_orders) OVER (PARTITION BY product_a) AS share
    FROM pairs WHERE shared_orders >= 2
), nodes AS MATERIALIZED (
    SELECT product_a AS product_id, count(*) AS neighbours, 1 / count(*) OVER () AS even
    FROM links GROUP BY product_a
), scores AS (
    SELECT 0 AS step, product_id, even, even AS score FROM nodes
    UNION ALL SELECT step + 1, product_b, even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_a = product_id WHERE step < 20 GROUP BY step, product_b, even
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 20"""
