"""Jobs that publish the datasets for dashboards and the sales report."""

from tillhouse.operators.dimensions import DIMENSION_TABLES
from tillhouse.operators.star import denormalize_star
from tillhouse.reports.dashboard import chart_datasets
from tillhouse.reports.orders import daily_sketches
from tillhouse.schemas import Table
from tillhouse.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse


def publish_extract(warehouse: Warehouse) -> int:
    """Overwrite ``star_extract`` with the fact table joined to its four dimensions."""
    txn = warehouse.begin()
    lines = denormalize_star(
        txn["fact_sales"], *(txn[name] for name in DIMENSION_TABLES)
    )
    row_count = txn.replace("star_extract", lines)
    txn.publish()
    return row_count


def publish_report(warehouse: Warehouse) -> int:
    """Overwrite ``report_datasets``, which has one partition per chart in the report.

    All charts are computed from the same warehouse snapshot, so their totals are consistent.
    """
    txn = warehouse.begin()
    with scratch_scope(txn.spark):
        charts = chart_datasets(
            txn["fact_sales"], txn["dim_region"], txn["dim_product"]
        )
        layout = Table(dict(charts.dtypes), partition_by=("dataset",))
        row_count = txn.replace("report_datasets", charts, layout)
    txn.publish()
    return row_count


def publish_sketches(warehouse: Warehouse) -> int:
    """Overwrite ``daily_sketches``, which is used to estimate distinct counts for any period."""
    txn = warehouse.begin()
    sketches = daily_sketches(txn["fact_sales"], txn["dim_region"])
    row_count = txn.replace("daily_sketches", sketches)
    txn.publish()
    return row_count
