"""The daily refresh: stage a delivery, run the quality gate, then load and publish it.

Each stage checkpoints its result in the staging table's metadata, in the same transaction as its
writes. A run restarted with the same ``run_id`` reads the checkpoints and skips completed stages.
Scheduling is left to an external scheduler.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import Any
from uuid import uuid4

from tillhouse.errors import DataError, QualityGateError
from tillhouse.functions.dates import utc_now
from tillhouse.operators.coercion import DEFAULT_RULES, TextRules
from tillhouse.plans.ingest import stage_files
from tillhouse.plans.load import LoadReport, load_star
from tillhouse.quality import gate
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Refresh settings. Stages are retried up to ``retries`` times, except on ``DataError``."""

    gate_rules: gate.GateRules = gate.DEFAULT_GATE
    text_rules: TextRules = DEFAULT_RULES
    multi_line: bool = False
    merge: bool = False
    retries: int = 2
    retry_delay_seconds: float = 300


DEFAULT_OPTIONS = RefreshOptions()


@dataclass(frozen=True)
class RefreshReport:
    """Quality gate metrics and load row counts for a published run."""

    run_id: str
    metrics: dict[str, Any]
    load: LoadReport


def refresh_from_files(
    warehouse: Warehouse,
    folder: str,
    run_id: str | None = None,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> RefreshReport:
    """Run the refresh on the CSV files in ``folder``."""
    load_staging = partial(
        stage_files,
        folder=folder,
        rules=options.text_rules,
        multi_line=options.multi_line,
    )
    return refresh(warehouse, load_staging, run_id, options)


def refresh(
    warehouse: Warehouse,
    load_staging: Callable[[Transaction, datetime], object],
    run_id: str | None = None,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> RefreshReport:
    """Run the refresh, calling ``load_staging`` to overwrite the staging table.

    Raises ``QualityGateError`` if the quality gate fails. The failed delivery remains in staging
    for inspection, and the star schema and summary are unchanged.
    """
    run_id = run_id or uuid4().hex

    def ingest(txn: Transaction) -> None:
        load_staging(txn, utc_now())

    def validate(txn: Transaction) -> dict[str, Any]:
        return gate.enforce(txn["stg_sales"], options.gate_rules)

    def load(txn: Transaction) -> dict[str, Any]:
        return asdict(load_star(txn, utc_now(), options.merge))

    results = {
        name: _with_retries(
            name, partial(_run_once, warehouse, run_id, name, stage_fn), options
        )
        for name, stage_fn in (("ingest", ingest), ("gate", validate), ("load", load))
    }
    report = RefreshReport(run_id, results["gate"], LoadReport(**results["load"]))
    log.info("Run %s published a summary of %d rows", run_id, report.load.summary_rows)
    return report


def _run_once(
    warehouse: Warehouse, run_id: str, name: str, stage_fn: Callable[[Transaction], Any]
) -> Any:
    """Run and publish a stage unless this run already completed it, and return its result."""
    txn = warehouse.begin()
    checkpoint = txn.notes("stg_sales")
    if checkpoint.get("run_id") == run_id and name in checkpoint:
        log.info("Run %s has already finished its %s stage", run_id, name)
        return checkpoint[name]
    log.info("Run %s starts its %s stage", run_id, name)
    try:
        result = stage_fn(txn)
    except QualityGateError:
        # The delivery must be fixed, so invalidate the checkpoint to re-ingest it on restart.
        txn.note("stg_sales", run_id=None)
        txn.publish()
        raise
    txn.note("stg_sales", run_id=run_id, **{name: result})
    txn.publish()
    return result


def _with_retries(
    name: str, operation: Callable[[], Any], options: RefreshOptions
) -> Any:
    for _ in range(options.retries):
        try:
            return operation()
        except DataError:
            raise
        except Exception:
            log.exception(
                "Stage %s failed; next try in %g s", name, options.retry_delay_seconds
            )
            time.sleep(options.retry_delay_seconds)
    return operation()
