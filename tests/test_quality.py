import pytest

from tests.rows import day, make_df, make_staging_row, values, write_tables
from tillhouse.errors import ConstraintError, QualityGateError
from tillhouse.quality import constraints, gate, queries
from tillhouse.schemas import Constraints, Unique


def make_staging_df(spark, rows=100, changed=0, **overrides):
    """Build ``rows`` valid staging rows, applying ``overrides`` to the first ``changed``."""
    lines = [
        make_staging_row(index, **(overrides if index < changed else {}))
        for index in range(rows)
    ]
    return make_df(spark, "stg_sales", lines)


@pytest.mark.parametrize(
    ("shape", "passes"),
    [
        ({"rows": 0}, False),
        ({"rows": 99}, False),
        ({"rows": 100}, True),
        ({"changed": 5, "customer_id": None}, True),
        ({"changed": 6, "customer_id": None}, False),
        ({"changed": 6, "sales": None}, False),
        ({"changed": 6, "profit": None}, False),
        ({"changed": 6, "order_date": None}, False),
        ({"changed": 50, "customer_id": "", "discount": None}, True),
        ({"changed": 1, "sales": -0.01}, False),
        ({"changed": 1, "sales": 0.0, "profit": -5.0}, True),
    ],
    ids=str,
)
def test_quality_gate_thresholds(spark, shape, passes):
    assert gate.measure(make_staging_df(spark, **shape)).first().overall_pass is passes


def test_duplicates_only_warn(spark, caplog):
    metrics = gate.enforce(make_staging_df(spark, changed=3, order_id="thrice"))
    assert (metrics["duplicate_groups"], metrics["overall_pass"]) == (1, True)
    assert "staged more than once" in caplog.text


def test_quality_gate_error_includes_all_metrics(spark):
    with pytest.raises(QualityGateError, match="'total_rows': 3") as exc_info:
        gate.enforce(make_staging_df(spark, rows=3))
    assert len(exc_info.value.metrics) == 11


def test_schema_check_detects_column_missing_from_files(spark, tmp_path):
    make_staging_df(spark).drop("state").write.parquet(
        str(tmp_path / "stg_sales.parquet")
    )
    failed_df = queries.dq_results_table(spark, str(tmp_path)).filter(
        "status <> 'PASS'"
    )
    assert values(failed_df, "check_name", "result", "status") == [
        ("schema_match", 12.0, "FAIL")
    ]


def test_constraints_apply_to_any_table(spark):
    df = spark.sql(
        """VALUES (1, 1, 'a', 'b,c'), (2, 1, 'a,b', 'c'), (3, NULL, 'a', NULL), (4, 4, 'a', NULL)
        t(line, id, x, y)"""
    )
    rules = Constraints(
        primary_key=("id",),
        not_null=("x",),
        unique=(
            Unique("lenient", ("x", "y")),
            Unique("strict", ("x", "y"), nulls_equal=True),
        ),
    )
    violations_df = constraints.find_violations(df, "t", rules, "line")
    assert values(violations_df, "row_key", "constraint_name") == [
        (1, "primary_key"),
        (2, "primary_key"),
        (3, "id_not_null"),
        (3, "strict"),
        (4, "strict"),
    ]
    with pytest.raises(
        ConstraintError, match=r"t.id_not_null \(1\), t.primary_key \(2\)"
    ):
        constraints.require_constraints(df, "t", rules)
    valid_df = df.filter("line IN (1, 4)")
    assert constraints.require_constraints(valid_df, "t", rules) is valid_df


def test_counts_conflicts_with_existing_rows_but_ignores_preexisting_violations(spark):
    existing = {"t": spark.sql("VALUES (1), (1), (2), (NULL) t(id)")}
    new = {"t": spark.sql("VALUES (2), (3) t(id)")}
    violations_df = constraints.count_violations(
        new, {"t": Constraints(primary_key=("id",))}, existing
    )
    assert values(violations_df) == [("t", "primary_key", 1)]


def test_delivery_with_no_parseable_rows_fails_quality_gate(spark, tmp_path):
    # The unparseable date is synthetic test data.
    feed = [
        {
            "record_id": 1,
            "delivery_date": day(1),
            "order_date": "2.1.2024",
            "sales": "-1",
        }
    ]
    results_df = queries.gate_by_delivery(
        spark, write_tables(tmp_path, order_feed=feed)
    )
    columns = ("delivery_date", "total_rows", "negative_sales", "overall_pass")
    assert values(results_df, *columns) == [(day(1), 0, 0, False)]
