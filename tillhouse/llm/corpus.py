"""Shared operator utilities for document keys and materializing intermediate results.

A document is identified by its id and text. Rows that match on both are the same document and get
the same result. Rows that only share an id, or have a null id, are separate documents. Operators
read only the columns they reference, so other columns can have any names.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, materialize_result, scratch_scope
from tillhouse.session import configured

BROADCAST_ROWS = 500_000
MAX_PASSES = 4
PASS_ITEMS = 25_000_000

_STEP_SETTINGS = {
    # Shuffle files are no longer needed once a step has been materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Run an operator in a scratch scope that keeps only ``materialize_result`` tables on disk."""
    with configured(spark, _STEP_SETTINGS), scratch_scope(spark):
        yield


def choose_num_passes(num_items: int) -> int:
    """Return the number of shuffle passes to use. Small inputs do not justify the extra jobs."""
    return min(MAX_PASSES, num_items // PASS_ITEMS + 1)


def split_by_key(rows: DataFrame, key: Column | str, passes: int) -> list[DataFrame]:
    """Hash-partition ``rows`` into ``passes`` DataFrames, keeping equal ``key`` values together."""
    return [
        rows.filter(F.pmod(F.xxhash64(key), F.lit(passes)) == n) for n in range(passes)
    ]


def one_by_one(parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize ``parts`` sequentially and union them, keeping one shuffle on disk at a time."""
    return reduce(DataFrame.union, map(materialize, parts))


def doc_key() -> Column:
    """Return the document join key. It is a struct, so joins match even when the id is null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("digest"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``doc`` key, ``text`` (with nulls as empty strings) and any extra columns."""
    return docs_df.select(
        doc_key().alias("doc"), text_or_empty().alias("text"), *extra_cols
    )


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of narrow, fixed-width rows if it is small.

    If ``array_col`` is given, each of its elements counts as a row toward the threshold.
    """
    flattened_df = df.select(F.explode_outer(array_col)) if array_col else df
    return F.broadcast(df) if flattened_df.count() <= BROADCAST_ROWS else df


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package, pickling its class by value.

    Workers cache the object across tasks.
    """

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(ByValue())


def exclude_docs(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against the ``doc`` keys in ``rejected_df``."""
    key_col = temp_column_name()
    keys_df = broadcast_if_small(
        materialize_result(rejected_df.select("doc").distinct()).toDF(key_col)
    )
    return docs_df.join(keys_df, doc_key() == F.col(key_col), "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array of integers in [0, ``count``); empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
