"""Time-based holdout splits for evaluating models on unseen dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_age(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add ``age``, in days before the latest ``date_column``. The last n days have ``age < n``."""
    latest_day = df.agg(F.max(F.unix_date(date_column))).first()[0]
    return df.withColumn("age", (latest_day or 0) - F.unix_date(date_column))
