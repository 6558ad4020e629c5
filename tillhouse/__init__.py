"""A retail sales data warehouse built on PySpark.

Order lines are ingested from CSV files into a typed staging table, validated by a quality gate,
loaded into a star schema and aggregated for dashboards. ``tillhouse.plans`` contains these jobs;
the other packages provide their DataFrame transformations and the downstream reports.
"""

__version__ = "0.1.0"
