"""Compare models with simple baselines on a holdout period and check for data leakage."""

from collections import Counter
from datetime import timedelta
from random import Random
from statistics import mean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, connect
from tests.rows import day, fact_rows, make_df, values
from tillhouse.models import customers, forecast, pricing, queries, recommend
from tillhouse.reports.sql import CUSTOMER_PROFILES, DAILY_SERIES, DATED_CUSTOMER_LINES
from tillhouse.sources.warehouse import read_tables


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def in_last_days(fact_df, days):
    return F.col("order_date") > fact_df.agg(F.max("order_date")).first()[
        0
    ] - timedelta(days=days)


def test_price_outliers_match_brute_force_sigma_clipping(spark):
    rng = Random(6)
    prices = {
        1: [rng.gauss(10, 0.1) for _ in range(60)] + [12, 30, 400, 9000],
        2: [5.0] * 40 + [5.005],
        3: [1.0],
        4: [0.0] + [rng.gauss(80, 1) for _ in range(30)],
    }
    lines = [
        {
            "product_sk": product,
            "sales": round(price * 1.5, 4),
            "quantity": 2,
            "discount": 0.25,
        }
        for product in prices
        for price in prices[product]
    ]
    invalid_lines = [
        {"quantity": 0},
        {"quantity": None},
        {"discount": 1.0},
        {"product_sk": 9},
    ]
    rows = fact_rows(lines + [line | {"sales": 1e6} for line in invalid_lines])

    expected = []
    for product in prices:
        product_rows = [
            row for row in rows[: len(lines)] if row["product_sk"] == product
        ]
        inliers = {row["sale_sk"]: row["sales"] / 2 / 0.75 for row in product_rows}
        for iteration in range(1, len(inliers)):
            mean_price, threshold = mean(inliers.values()), max(
                3 * stdev(inliers.values()), 0.01
            )
            outliers = [
                key
                for key, price in inliers.items()
                if abs(price - mean_price) > threshold
            ]
            expected += [
                (key, f"P{product}", inliers.pop(key), iteration) for key in outliers
            ]

    products = [{"product_sk": key, "product_id": f"P{key}"} for key in prices]
    outliers_df = pricing.find_price_outliers(
        make_df(spark, "fact_sales", rows), make_df(spark, "dim_product", products)
    )
    assert max(iteration for *_, iteration in expected) >= 4
    assert values(outliers_df) == sorted(expected)


def test_forecast_beats_recent_mean_baseline(spark, large):
    result = to_pandas(queries.revenue_forecast(spark, large))
    series = connect(large).sql(f"""
        SELECT region, amount::DOUBLE amount, max(sales_date) OVER () - sales_date age
        FROM {DAILY_SERIES} ORDER BY region, sales_date""")
    series = series.df()
    result = result.sort_values(["region", "sales_date"])
    assert list(result.actual) == pytest.approx(list(series.query("age < 28").amount))
    recent_mean = series.query("28 <= age < 56").groupby("region").amount.mean()
    baseline_error = (result.actual - result.region.map(recent_mean)).abs().sum()
    assert (result.actual - result.forecast).abs().sum() < baseline_error


def test_forecast_does_not_leak_holdout_sales(spark, sample):
    fact_df, regions_df = read_tables(spark, sample, "fact_sales", "dim_region")
    perturbed_df = fact_df.withColumn(
        "sales", F.when(in_last_days(fact_df, 28), 1e6).otherwise(fact_df.sales)
    )
    original, perturbed = (
        values(forecast.backtest_forecast(df, regions_df).drop("actual"))
        for df in (fact_df, perturbed_df.repartition(3))
    )
    assert perturbed == original


def test_forecast_handles_short_history_and_refunds(spark):
    lines = [
        {"region_sk": 1, "order_date": day(0), "sales": 30.0},
        {"region_sk": 2, "order_date": day(0), "sales": -10.0},
        {"region_sk": 3, "order_date": day(28)},
    ]
    regions = [{"region_sk": key, "region": f"R{key}"} for key in (1, 2, 3)]
    result_df = forecast.backtest_forecast(
        make_df(spark, "fact_sales", fact_rows(lines)),
        make_df(spark, "dim_region", regions),
    )
    assert Counter(values(result_df, "region", "forecast")) == {
        ("R1", 30.0): 28,
        ("R2", 0.0): 28,
    }


def test_loss_classifier_beats_discount_and_base_rate_baselines(spark, sample):
    lines = connect(sample).sql("""
        SELECT sale_sk, discount, profit < 0 lost, max(order_date) OVER () - order_date < 90 scored
        FROM fact_sales WHERE order_date IS NOT NULL""")
    lines = lines.df()
    result = to_pandas(queries.loss_classifier(spark, sample)).merge(
        lines, on="sale_sk"
    )
    probs = result.loss_probability
    assert sorted(result.sale_sk) == sorted(lines.sale_sk[lines.scored])
    assert (result.is_loss == result.lost).all() and probs.between(0, 1).all()
    assert area_under_roc(probs, result.lost) > area_under_roc(
        result.discount, result.lost
    )
    base_rate = lines.lost[~lines.scored].mean()
    assert ((probs - result.lost) ** 2).mean() < ((base_rate - result.lost) ** 2).mean()


def test_loss_classifier_does_not_leak_holdout_profits(spark, awkward):
    fact_df, products_df = read_tables(spark, awkward, "fact_sales", "dim_product")
    perturbed_df = fact_df.withColumn(
        "profit", F.when(in_last_days(fact_df, 90), -5.0).otherwise(fact_df.profit)
    )
    original, perturbed = (
        values(pricing.predict_loss_probabilities(df, products_df).drop("is_loss"))
        for df in (fact_df, perturbed_df.repartition(3))
    )
    assert perturbed == original
    assert len(original) == fact_df.where(in_last_days(fact_df, 90)).count()
    assert all(0 <= prob <= 1 for _, prob in original)


def test_repurchase_model_is_comparable_to_recency_and_beats_base_rate(spark, sample):
    history = connect(sample).sql(f"""
        SELECT customer_id, -min(age) FILTER (age >= 180) recency, min(age) < 180 returned
        FROM (SELECT *, max(order_date) OVER () - order_date age FROM {DATED_CUSTOMER_LINES})
        GROUP BY ALL HAVING max(age) >= 180""")
    history = history.df()
    result = to_pandas(queries.repurchase_model(spark, sample))
    assert sorted(result.customer_id) == sorted(history.customer_id)
    result = result.merge(history, on="customer_id")
    probs = result.repurchase_probability
    labels = result.returned
    assert (result.repurchased == labels).all()
    assert (
        area_under_roc(probs, labels) >= area_under_roc(result.recency, labels) - 0.05
    )
    assert ((probs - labels) ** 2).mean() < ((labels.mean() - labels) ** 2).mean()


def test_repurchase_model_does_not_leak_holdout_purchases(spark, awkward):
    fact_df, customers_df = read_tables(spark, awkward, "fact_sales", "dim_customer")
    perturbed_key = F.when(in_last_days(fact_df, 180), 2).otherwise(fact_df.customer_sk)
    original, perturbed = (
        values(
            customers.predict_repurchase_probabilities(df, customers_df).drop(
                "repurchased"
            )
        )
        for df in (
            fact_df,
            fact_df.withColumn("customer_sk", perturbed_key).repartition(3),
        )
    )
    assert original and perturbed == original


def test_segments_are_compact_and_deterministic(spark, sample):
    segments_df = queries.customer_segments(spark, sample)
    assert_matches_sql(segments_df.drop("segment"), sample, CUSTOMER_PROFILES)
    result = to_pandas(segments_df)
    points = np.log1p(
        result[["recency_days", "orders", "spend"]].clip(lower=0).to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.4 * (points**2).sum()

    fact_df, customers_df = read_tables(spark, sample, "fact_sales", "dim_customer")
    assert values(customers.segments(fact_df.repartition(5), customers_df)) == values(
        segments_df
    )


def test_similar_customers_share_a_segment(spark):
    lines = fact_rows([{"customer_sk": key, "sales": -1.0 * key} for key in range(3)])
    customer_rows = [{"customer_sk": key, "customer_id": f"C{key}"} for key in range(3)]
    result_df = customers.segments(
        make_df(spark, "fact_sales", lines),
        make_df(spark, "dim_customer", customer_rows),
    )
    assert values(result_df, "segment") == [(0,)] * 3


def split_purchases(location):
    """Split (customer, product) pairs into a training set and a holdout set (the last 90 days)."""
    lines = connect(location).sql(f"""
        SELECT customer_id, product_id, max(order_date) OVER () - order_date < 90
        FROM {DATED_CUSTOMER_LINES} JOIN dim_product USING (product_sk)""")
    lines = lines.fetchall()
    return (
        {line[:2] for line in lines if line[2] == is_holdout}
        for is_holdout in (False, True)
    )


def test_recommendations_get_more_hits_than_popularity_baseline(spark, large):
    train, holdout = split_purchases(large)
    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer, num_seen in Counter(customer for customer, _ in train).items():
        unseen = [
            product
            for product in best_sellers[: num_seen + 10]
            if (customer, product) not in train
        ]
        baseline_hits += sum((customer, product) in holdout for product in unseen[:10])
    recs = values(
        queries.product_recommendations(spark, large), "customer_id", "product_id"
    )
    assert len(holdout.intersection(recs)) > baseline_hits


def test_recommends_up_to_ten_unseen_products_per_customer(spark, awkward):
    train, _ = split_purchases(awkward)
    all_products = {product for _, product in train}
    recs = values(queries.product_recommendations(spark, awkward))
    rec_counts = set()
    for customer in {customer for customer, _ in train} | {rec[0] for rec in recs}:
        unseen = {
            product for product in all_products if (customer, product) not in train
        }
        customer_recs = [rec for rec in recs if rec[0] == customer]
        assert [rank for _, rank, _ in customer_recs] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert len({product for _, _, product in customer_recs} & unseen) == len(
            customer_recs
        )
        rec_counts.add(len(customer_recs))
    assert min(rec_counts) < max(rec_counts) == 10

    fact_df, *dimensions = read_tables(
        spark, awkward, "fact_sales", "dim_customer", "dim_product"
    )
    perturbed_key = F.when(in_last_days(fact_df, 90), 500).otherwise(fact_df.product_sk)
    perturbed_df = fact_df.withColumn("product_sk", perturbed_key).repartition(3)
    assert values(recommend.backtest_recommendations(perturbed_df, *dimensions)) == recs


@pytest.mark.parametrize(
    "query",
    [
        queries.price_outliers,
        queries.loss_classifier,
        queries.revenue_forecast,
        queries.customer_segments,
        queries.repurchase_model,
        queries.product_recommendations,
    ],
)
def test_empty_fact_table_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_pruning_does_not_change_recommendations(spark):
    rng = Random(11)
    lines = [
        (order, order % 45, int(60 ** rng.random()))
        for order in range(400)
        for _ in range(rng.randint(1, 4))
    ]
    orders = {
        p: {order for order, _, product in lines if product == p} for _, _, p in lines
    }
    total_purchases = sum(map(len, orders.values()))
    expected = []
    for customer in range(45):
        history = Counter(product for _, buyer, product in lines if buyer == customer)
        scores = {}
        for p in orders.keys() - history.keys():
            confidence = {
                q: len(orders[p] & orders[q]) / (len(orders[q]) + 3) for q in history
            }
            affinity = sum(
                int(history[q] * confidence[q] / (history.total() + 3) * 10**9)
                for q in history
            )
            scores[p] = len(orders[p]) / total_purchases + 0.3 * affinity / 10**9
        top_products = sorted((-score, p) for p, score in scores.items())[:3]
        expected += [(customer, rank, p) for rank, (_, p) in enumerate(top_products, 1)]
    purchases_df = spark.createDataFrame(
        lines, "order_id long, customer_sk long, product_sk long"
    )
    assert values(recommend.recommend(purchases_df, count=3)) == expected


def test_only_unresolved_customers_fall_back_to_per_rule_matching(spark, monkeypatch):
    rng = Random(5)
    lines = [
        (order, int(80 ** rng.random()), int(300 ** rng.random()))
        for order in range(500)
        for _ in range(rng.randint(1, 5))
    ]
    lines += [(500, None, 1), (500, 7, None), (501, 99, 999)]
    purchases_df = spark.createDataFrame(
        lines, "order_id long, customer_sk long, product_sk long"
    )
    strong_matches = recommend._strong_matches
    customer_counts = []

    def spy_strong_matches(preferences_df, *args):
        customer_counts.append(preferences_df.select("customer_sk").distinct().count())
        return strong_matches(preferences_df, *args)

    monkeypatch.setattr(recommend, "_strong_matches", spy_strong_matches)
    recs = values(recommend.recommend(purchases_df, count=2))
    assert customer_counts == [0]
    assert (
        values(
            recommend.recommend(purchases_df, count=2, head_rules=3, block_purchases=40)
        )
        == recs
    )
    assert values(recommend.recommend(purchases_df, count=2, block_purchases=1)) == recs
    assert 0 < customer_counts[1] < customer_counts[2]
