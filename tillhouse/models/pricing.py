"""Models of how prices and discounts affect order line margins."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_total
from tillhouse.models.holdout import with_age
from tillhouse.models.logistic import fit_probability
from tillhouse.operators.star import filter_dated_lines, with_product
from tillhouse.scratch import materialize, materialize_with_count

# Prior weight: with this many lines, a product or sub-category mean weighs as much as its parent's.
_PRIOR_LINES = 20


def find_price_outliers(
    fact: DataFrame,
    products: DataFrame,
    num_stddevs: float = 3,
    min_deviation: float = 0.01,
) -> DataFrame:
    """Find outliers in each product's undiscounted unit prices using iterative sigma clipping.

    A large error inflates the standard deviation and masks smaller ones, so clipping repeats until
    no lines are removed. ``round_no`` is the iteration that removed a line. Once a product's
    minimum and maximum prices are within bounds, its lines are excluded from later iterations.
    """

    def is_outlier(price_col: str) -> Column:
        deviation = F.abs(F.col(price_col) - F.col("mean"))
        return (deviation > num_stddevs * F.col("spread")) & (deviation > min_deviation)

    unit_price = F.col("sales") / F.col("quantity") / (1 - F.col("discount"))
    lines = with_product(fact.filter("quantity > 0 AND discount < 1"), products).select(
        "sale_sk", "product_id", unit_price.alias("unit_price")
    )
    outlier_dfs = []
    for iteration in count(1):
        price_stats = lines.groupBy("product_id").agg(
            F.avg("unit_price").alias("mean"),
            F.stddev_samp("unit_price").alias("spread"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
        unconverged_stats, unconverged_count = materialize_with_count(
            price_stats.filter(is_outlier("lowest") | is_outlier("highest")).drop(
                "lowest", "highest"
            )
        )
        candidates = lines.join(unconverged_stats, "product_id")
        candidates = (
            materialize(candidates) if unconverged_count else candidates.limit(0)
        )
        outliers = candidates.filter(is_outlier("unit_price"))
        outlier_dfs.append(
            outliers.select(*lines.columns, F.lit(iteration).alias("round_no"))
        )
        if not unconverged_count:
            return reduce(DataFrame.union, outlier_dfs)
        lines = candidates.filter(~is_outlier("unit_price")).select(*lines.columns)


def fit_margin_regressions(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per sub-category, the least-squares line of margin on discount and where it crosses zero."""
    lines = with_product(fact.filter("sales > 0"), products).dropna(
        subset="sub_category"
    )
    margin = F.col("profit") / F.col("sales")
    fits = lines.groupBy("sub_category").agg(
        F.count("*").alias("line_count"),
        F.regr_intercept(margin, "discount").alias("intercept"),
        F.regr_slope(margin, "discount").alias("slope"),
        (F.min("discount") < F.max("discount")).alias("varies"),
    )
    break_even = F.when(F.col("slope") < 0, -F.col("intercept") / F.col("slope"))
    return (
        fits.filter("varies")
        .drop("varies")
        .withColumn("break_even_discount", break_even)
    )


def predict_loss_probabilities(
    fact: DataFrame, products: DataFrame, holdout_days: int = 90
) -> DataFrame:
    """Predict the loss probability of each line in the last ``holdout_days`` from earlier lines.

    A line makes a loss when its cost exceeds its discounted price. The training lines give each
    product's expected cost as a fraction of list price, and a logistic regression maps the log
    ratio of expected cost to discounted price to a probability.
    """
    net_price_ratio = F.greatest(1 - F.col("discount"), F.lit(0.01))
    cost_ratio = net_price_ratio * (1 - F.col("profit") / F.col("sales"))
    is_training = F.col("age") >= holdout_days
    observed_cost_ratio = F.when(
        is_training & (F.col("sales") > 0), _clamp(cost_ratio, 0.01, 2)
    )
    lines = with_age(filter_dated_lines(fact)).withColumn(
        "observed", observed_cost_ratio
    )

    history, global_mean = _cost_history(lines, products)
    # Leave-one-out: exclude each training line from its product's mean, as holdout lines are.
    expected_cost_ratio = _shrunk_mean(
        F.zeroifnull(F.col("total") - F.zeroifnull("observed")),
        F.zeroifnull(F.col("lines") - F.isnotnull("observed").cast("int")),
        F.coalesce("prior", F.lit(global_mean)),
    )
    examples = lines.join(history, "product_sk", "left").withColumns(
        {
            "is_loss": F.col("profit") < 0,
            "cost_pressure": F.log(expected_cost_ratio / net_price_ratio),
            "unpaid": (F.col("sales") <= 0).cast("double"),
        }
    )
    feature_steps = {"cost_pressure": 0.01, "discount": 0.01, "unpaid": 1}
    probability = fit_probability(
        examples.filter(is_training), "is_loss", feature_steps
    )
    return examples.filter(~is_training).select(
        "sale_sk", "is_loss", probability.alias("loss_probability")
    )


def _cost_history(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, float]:
    """Per product its observed ``total``, ``lines`` and sub-category ``prior``; and the mean."""
    product_stats = lines.groupBy("product_sk").agg(
        money_total("observed").alias("total"), F.count("observed").alias("lines")
    )
    sub_categories = products.select(
        "product_sk", F.struct("category", "sub_category").alias("family")
    )
    history = materialize(sub_categories.join(product_stats, "product_sk", "left"))
    total = money_total("total")
    line_count = F.zeroifnull(F.sum("lines"))
    global_mean = history.agg(F.try_divide(total, line_count)).first()[0] or 1.0
    prior = _shrunk_mean(total, line_count, F.lit(global_mean)).alias("prior")
    return (
        history.join(materialize(history.groupBy("family").agg(prior)), "family"),
        global_mean,
    )


def _shrunk_mean(total: Column, line_count: Column, prior: Column) -> Column:
    return (total + _PRIOR_LINES * prior) / (line_count + _PRIOR_LINES)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
