"""Data quality checks that staging must pass before it is loaded.

Too few rows, too many nulls or any negative sale fail the gate. Duplicates only trigger a warning,
since the load removes them. Zero sales and negative profit are valid.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateRules:
    """Quality gate configuration. Both thresholds are inclusive."""

    min_rows: int = 100
    max_null_fraction: float = 0.05
    critical_columns: tuple[str, ...] = ("sales", "profit", "order_date", "customer_id")


DEFAULT_GATE = GateRules()


def build_count_aggregates(
    rules: GateRules = DEFAULT_GATE, among: Column | None = None
) -> dict[str, Column]:
    """Build the gate's additive count aggregates, optionally filtered by ``among``."""
    among = F.lit(True) if among is None else among
    return {
        "total_rows": F.count_if(among),
        "negative_sales": F.count_if(among & (F.col("sales") < 0)),
        **{
            f"null_{name}": F.count_if(among & F.isnull(name))
            for name in rules.critical_columns
        },
    }


def with_verdict(counts: DataFrame, rules: GateRules = DEFAULT_GATE) -> DataFrame:
    """Add null fractions and pass/fail flags to the counts from ``build_count_aggregates``."""
    null_fractions = {
        f"null_pct_{name}": F.col(f"null_{name}") / F.greatest("total_rows", F.lit(1))
        for name in rules.critical_columns
    }
    row_count_ok = F.col("total_rows") >= rules.min_rows
    sales_ok = F.col("negative_sales") == 0
    passed = row_count_ok & sales_ok
    for fraction in null_fractions.values():
        passed &= fraction <= rules.max_null_fraction
    return counts.withColumns(
        {
            **null_fractions,
            "row_count_ok": row_count_ok,
            "sales_ok": sales_ok,
            "overall_pass": passed,
        }
    )


def measure(
    staged: DataFrame,
    rules: GateRules = DEFAULT_GATE,
    by: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Compute all metrics and pass/fail flags in one scan, as one row or one per ``by`` group.

    Only rows matching ``among`` are counted, but groups with no matching rows are still evaluated.
    """
    counts = build_count_aggregates(rules, among)
    per_line = staged.groupBy(*by, *LINE_KEY).agg(
        *(counts[name].alias(name) for name in counts)
    )
    totals = per_line.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        F.count_if(F.col("total_rows") > 1).alias("duplicate_groups"),
    )
    return with_verdict(totals, rules).select(
        *by,
        "total_rows",
        "row_count_ok",
        *(f"null_pct_{name}" for name in rules.critical_columns),
        "duplicate_groups",
        (F.col("duplicate_groups") == 0).alias("duplicates_ok"),
        "negative_sales",
        "sales_ok",
        "overall_pass",
    )


def measure_without_duplicate_check(
    staged: DataFrame, rules: GateRules = DEFAULT_GATE
) -> DataFrame:
    """Evaluate the gate like ``measure``, but skip the duplicate check to avoid its shuffle."""
    counts = build_count_aggregates(rules)
    return with_verdict(
        staged.agg(*(counts[name].alias(name) for name in counts)), rules
    )


def enforce(staged: DataFrame, rules: GateRules = DEFAULT_GATE) -> dict[str, Any]:
    """Return the metrics if staging passes; raise ``QualityGateError`` with them if not."""
    metrics = measure(staged, rules).first().asDict()
    if not metrics["duplicates_ok"]:
        log.warning(
            "%d order lines are staged more than once", metrics["duplicate_groups"]
        )
    if not metrics["overall_pass"]:
        log.error("Staging failed the quality gate: %s", metrics)
        raise QualityGateError(metrics)
    log.info("Staging passed the quality gate: %s", metrics)
    return metrics


def build_results_table(
    metrics: DataFrame, stored_columns: Collection[str], rules: GateRules = DEFAULT_GATE
) -> DataFrame:
    """Unpivot the output of ``measure`` into one row per check and add a schema check."""

    def build_check(
        name: str, rule: str, passed: Column, failure_status: str = "FAIL"
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(rule).alias("rule"),
            F.col(name).cast("double").alias("result"),
            F.when(passed, "PASS").otherwise(failure_status).alias("status"),
        )

    limit = rules.max_null_fraction
    expected_count = len(ORDER_COLUMNS)
    fraction_columns = [f"null_pct_{name}" for name in rules.critical_columns]
    checks = [
        build_check(
            "row_count", f"at least {rules.min_rows} rows", F.col("row_count_ok")
        ),
        *(
            build_check(name, f"at most {limit:.1%} null", F.col(name) <= limit)
            for name in fraction_columns
        ),
        build_check(
            "duplicate_groups", "no order line twice", F.col("duplicates_ok"), "WARN"
        ),
        build_check("negative_sales", "no sales below 0", F.col("sales_ok")),
        build_check(
            "schema_match",
            f"all {expected_count} order columns",
            F.col("schema_match") == expected_count,
        ),
    ]
    present_count = sum(name in stored_columns for name in ORDER_COLUMNS)
    results = {"row_count": F.col("total_rows"), "schema_match": F.lit(present_count)}
    return metrics.withColumns(results).select(F.inline(F.array(*checks)))
