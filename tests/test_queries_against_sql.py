"""Compare every query that has a SQL equivalent with its reference SQL on DuckDB."""

import re

import pytest
from tillhouse.sources import files
from tillhouse.streaming import queries as streams

UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in a task": r"EvalPython|InPandas|InArrow",
    "a window over all rows": r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition",
}


def name(query):
    return query.__name__


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ] == []


@pytest.fixture
def scalable_writes(monkeypatch):
    """Check the physical plan of every table a query writes for unscalable operators."""
    write = files.write_parquet

    def check_and_write(df, /, *args, **kwargs):
        assert_scalable(df)
        return write(df, *args, **kwargs)

    monkeypatch.setattr(files, "write_parquet", check_and_write)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT rank() OVER (ORDER BY id % 3) FROM range(9)",
        "FROM range(3) a, range(3) b SELECT 1",
    ],
)
def test_plan_check_detects_unscalable_operators(spark, sql):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(sql))
