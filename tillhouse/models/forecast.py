"""Daily revenue forecasting by region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.models.holdout import with_age
from tillhouse.reports.trends import build_daily_series
from tillhouse.scratch import materialize

# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
_SEASONAL_PERIOD_DAYS = 364


def backtest_forecast(
    fact: DataFrame, regions: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast each region's last ``horizon`` days from earlier data, alongside the ``actual``.

    A single region's daily revenue is too noisy, so the demand pattern is estimated across all
    regions. The forecast is the product of:

    - the baseline: mean revenue for that weekday over the past year;
    - the median ratio of recent revenue to the baseline, which is robust to spikes and closures;
    - the seasonal change over the same period in prior years;
    - the region's share of revenue over the past year.
    """
    series = with_age(materialize(build_daily_series(fact, regions)), "sales_date")
    series = series.withColumn("weekday", F.weekday("sales_date"))
    age = F.col("age")
    history = series.filter(age >= horizon)
    in_past_year = age < horizon + _SEASONAL_PERIOD_DAYS

    daily_totals = history.groupBy("age", "weekday").agg(
        F.sum("revenue").alias("revenue")
    )
    weekday_means = (
        daily_totals.filter(in_past_year)
        .groupBy("weekday")
        .agg(F.avg("revenue").alias("usual"))
    )
    recent = daily_totals.filter(age < 2 * horizon).join(weekday_means, "weekday")
    level_factor = recent.agg(F.median(ratio("revenue", "usual"))).scalar()
    baseline = F.coalesce("usual", weekday_means.agg(F.avg("usual")).scalar()).cast(
        "double"
    )

    active_regions = (
        history.filter("lines > 0")
        .groupBy("region")
        .agg(F.sum(F.when(in_past_year, F.col("revenue"))).alias("yearly"))
    )
    region_share = ratio("yearly", active_regions.agg(F.sum("yearly")).scalar())
    forecast = (
        baseline * level_factor * _seasonal_change(daily_totals, horizon) * region_share
    )
    holdout = (
        series.filter(age < horizon)
        .join(active_regions, "region")
        .join(weekday_means, "weekday", "left")
    )
    return holdout.select(
        "region",
        "sales_date",
        F.col("revenue").cast("double").alias("actual"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _seasonal_change(daily_totals: DataFrame, horizon: int) -> Column:
    """Return the ratio of forecast-period revenue to preceding-period revenue in prior years.

    A single year gives a noisy estimate, so with n years the ratio is shrunk toward 1 by raising
    it to the power n / (n + 1). Returns 1 if there are no usable prior years.
    """
    offset = F.pmod("age", F.lit(_SEASONAL_PERIOD_DAYS))
    years = (
        daily_totals.filter(offset < 2 * horizon)
        .groupBy(F.floor(F.col("age") / _SEASONAL_PERIOD_DAYS))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.when(offset < horizon, F.col("revenue"))).alias("coming"),
            F.sum(F.when(offset >= horizon, F.col("revenue"))).alias("recent"),
        )
    )
    valid_years = years.filter(f"days = {2 * horizon} AND coming > 0 AND recent > 0")
    seasonal_factor = F.pow(
        ratio(F.sum("coming"), F.sum("recent")), F.count("*") / (F.count("*") + 1)
    )
    return valid_years.agg(F.coalesce(seasonal_factor, F.lit(1.0))).scalar()
