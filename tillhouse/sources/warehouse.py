"""Versioned Parquet tables with atomic multi-table commits.

Each write goes to its own directory, ``<root>/<table>/write=<id>``. A transaction commits by
creating a small version file, ``<root>/_versions/<n>.json``, that lists every table's directories.
Readers use the latest version file, so they never see a partial load, and a failed job leaves only
unreferenced directories. Nothing is overwritten or deleted. A single writer is assumed; a
concurrent writer fails on commit.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import MissingTableError
from tillhouse.schemas import TABLES, WAREHOUSE_TABLES, Table, ddl
from tillhouse.sources import catalog, files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Stored:
    """Storage metadata for one table.

    ``writes`` are directories inside the warehouse, each a whole write or one of its partitions.
    ``adopted`` are external Parquet paths. ``notes`` are job-defined properties of the current
    data and are discarded when the table is overwritten.
    """

    columns: Mapping[str, str]
    writes: Sequence[str] = ()
    adopted: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def empty(cls, layout: Table) -> "Stored":
        return cls(
            layout.columns, partition_by=layout.partition_by, newest_by=layout.newest_by
        )


class Snapshot(Mapping[str, DataFrame]):
    """The tables as of one version. ``snapshot["fact_sales"]`` is a DataFrame.

    ``streams`` records each streaming job's progress when the version was committed.
    ``database`` is the Spark catalog database, if any, whose views track the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: Mapping[str, Stored],
        streams: Mapping[str, Any] | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = dict(tables)
        self.streams = dict(streams or {})
        self.database = database

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._stored(name))

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the job-defined properties of a table's current data."""
        return self.tables[name].notes if name in self else {}

    def layout(self, name: str) -> Table:
        """Return a table's declared layout, falling back to the one it was written with."""
        meta = self._stored(name)
        return TABLES.get(name) or Table(
            meta.columns,
            partition_by=tuple(meta.partition_by),
            newest_by=tuple(meta.newest_by),
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet paths. With ``newest_by``, they also contain superseded rows."""
        meta = self._stored(name)
        return [
            *meta.adopted,
            *(self._folder(name, write_dir) for write_dir in meta.writes),
        ]

    def register_views(self) -> None:
        """Register every table in this snapshot as a temporary view in the current session."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def _stored(self, name: str) -> Stored:
        if name not in self:
            raise MissingTableError(f"There is no table {name} in {self.root}")
        return self.tables[name]

    def _folder(self, name: str, write_dir: str) -> str:
        return f"{self.root}/{name}/{write_dir}"

    def _read(self, name: str, meta: Stored) -> DataFrame:
        schema = ddl(meta.columns)
        dfs = [self.spark.read.schema(schema).parquet(path) for path in meta.adopted]
        if dfs and TABLES[name].derived:
            derived = {
                column: F.expr(sql) for column, sql in TABLES[name].derived.items()
            }
            dfs = [df.withColumns(derived) for df in dfs]
        if meta.writes:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{name}"
            )
            writes_df = reader.parquet(
                *(self._folder(name, path) for path in meta.writes)
            )
            if meta.newest_by and len(meta.writes) > 1:
                window = Window.partitionBy(*meta.newest_by).orderBy(F.desc("write"))
                writes_df = writes_df.withColumn("write", F.rank().over(window)).filter(
                    "write = 1"
                )
            dfs.append(writes_df.drop("write"))
        if not dfs:
            return empty_table(self.spark, meta.columns)
        # Spark puts partition columns last, so restore the schema order before the union.
        columns = list(meta.columns)
        aligned_dfs = (
            df if df.columns == columns else df.select(*columns) for df in dfs
        )
        return reduce(DataFrame.union, aligned_dfs)


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes; others see them after ``publish``.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark,
            base.root,
            base.version + 1,
            base.tables,
            base.streams,
            base.database,
        )
        self._own_writes: set[str] = set()

    def replace(self, name: str, df: DataFrame, layout: Table | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._write(name, df, layout, None)

    def append(self, name: str, df: DataFrame, layout: Table | None = None) -> int:
        """Append ``df`` without rewriting existing data and return the number of rows written."""
        return self._write(name, df, layout, self.tables.get(name))

    def clear(self, name: str, layout: Table | None = None) -> None:
        """Truncate a table."""
        self.tables[name] = Stored.empty(layout or TABLES[name])

    def adopt(self, name: str, *paths: str) -> None:
        """Register external Parquet data as a declared table, without copying or modifying it.

        Derived columns are computed on read; other columns missing from the files are null.
        """
        qualified_paths = [
            files.resolve_path(self.spark, path)[1].toString() for path in paths
        ]
        self.tables[name] = Stored(TABLES[name].columns, adopted=qualified_paths)

    def take_partitions(self, name: str, values: Sequence[int | None]) -> DataFrame:
        """Detach the partitions for ``values`` from a table and return their rows for rewriting.

        External data is unpartitioned, so a path containing any of the values is detached in full.
        """
        meta, (column,) = self._stored(name), TABLES[name].partition_by
        targets = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        partitions = [write_dir for write_dir in meta.writes if "/" in write_dir] + [
            f"{write_dir}/{partition}"
            for write_dir in meta.writes
            for partition in files.list_names(self.spark, self._folder(name, write_dir))
            if partition.startswith(f"{column}=")
        ]
        is_target = F.coalesce(
            F.col(column).isin(values), F.isnull(column) & (None in values)
        )
        external = {
            path: self._read(name, Stored(meta.columns, adopted=[path]))
            for path in meta.adopted
        }
        detached = replace(
            meta,
            writes=[folder for folder in partitions if folder.split("/")[1] in targets],
            adopted=[
                path
                for path, df in external.items()
                if not df.filter(is_target).isEmpty()
            ],
        )
        self.tables[name] = replace(
            meta,
            writes=[folder for folder in partitions if folder not in detached.writes],
            adopted=[path for path in external if path not in detached.adopted],
        )
        return self._read(name, detached)

    def note(self, name: str, **notes: Any) -> None:
        """Set JSON-serializable properties on a table's current data."""
        self.tables[name] = replace(
            self._stored(name), notes={**self.notes(name), **notes}
        )

    def added(self, name: str) -> DataFrame:
        """Return the rows that this transaction wrote to a table."""
        meta = self._stored(name)
        new_writes = [
            write_dir for write_dir in meta.writes if write_dir in self._own_writes
        ]
        return self._read(name, Stored(meta.columns, new_writes))

    def kept(self, name: str) -> DataFrame:
        """Return the pre-existing rows of a table that this transaction retains."""
        meta = self._stored(name)
        prior_writes = [
            write_dir for write_dir in meta.writes if write_dir not in self._own_writes
        ]
        return self._read(name, replace(meta, writes=prior_writes))

    def publish(self) -> Snapshot:
        """Commit the transaction, making all writes visible to readers atomically."""
        tables = {name: asdict(meta) for name, meta in self.tables.items()}
        payload = {"tables": tables, "streams": self.streams, "database": self.database}
        version_file = _version_file(self.root, self.version)
        files.create_text_atomically(
            self.spark, version_file, json.dumps(payload, indent=1)
        )
        if self.database:
            paths = {name: self.paths(name) for name in WAREHOUSE_TABLES}
            catalog.point_views(
                self.spark, self.database, f"{self.root}/_catalog", paths
            )
        return Snapshot(
            self.spark,
            self.root,
            self.version,
            self.tables,
            self.streams,
            self.database,
        )

    def _write(
        self, name: str, df: DataFrame, layout: Table | None, base: Stored | None
    ) -> int:
        layout = layout or TABLES.get(name) or Table(dict(df.dtypes))
        df = df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) `{column}`"
                for column, dtype in layout.columns.items()
            )
        )
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        meta = base or Stored.empty(layout)
        write_dir = (
            f"{_version_prefix(self.version)}-{len(meta.writes):06d}-{uuid4().hex[:12]}"
        )
        folder = self._folder(name, write_dir)
        count = files.write_parquet(df, folder, layout.partition_by, rows=F.count("*"))[
            "rows"
        ]
        self.tables[name] = (
            replace(meta, writes=[*meta.writes, write_dir]) if count else meta
        )
        self._own_writes.add(write_dir)
        return count


class Warehouse:
    """The warehouse under ``root``. Before the first commit it contains seven empty tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (default: latest), isolated from later commits."""
        version = self.latest_version() if version is None else version
        if version == 0:
            tables = {
                name: Stored.empty(table) for name, table in WAREHOUSE_TABLES.items()
            }
            return Snapshot(self.spark, self.root, version, tables)
        payload = json.loads(
            files.read_text(self.spark, _version_file(self.root, version))
        )
        tables = {name: Stored(**meta) for name, meta in payload["tables"].items()}
        streams = payload["streams"]
        database = payload.get("database")
        return Snapshot(self.spark, self.root, version, tables, streams, database)

    def begin(self) -> Transaction:
        """Begin a transaction based on the latest version."""
        return Transaction(self.snapshot())

    def latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes few lookups even after many streaming commits.
        """

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, _version_file(self.root, version))

        bound = 1
        while not is_uncommitted(bound):
            bound *= 2
        return (
            bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_uncommitted) - 1
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List the data directories not referenced by the last ``keep_versions`` versions.

        The caller is responsible for applying the retention policy. Directories from loads that may
        still be running are excluded.
        """
        if keep_versions < 1:
            raise ValueError("At least the newest version must be kept")
        latest = self.latest_version()
        retained = (
            self.snapshot(version) for version in range(1, latest + 1)[-keep_versions:]
        )
        in_use = {
            path
            for tables in retained
            for name in tables
            for path in tables.paths(name)
        }
        in_use |= {path.rpartition("/")[0] for path in in_use}
        candidates = (
            f"{self.root}/{table}/{write_dir}"
            for table in files.list_names(self.spark, self.root)
            if not table.startswith("_")
            for write_dir in files.list_names(self.spark, f"{self.root}/{table}")
            if _version_prefix(0) < write_dir < _version_prefix(latest + 1)
        )
        return [folder for folder in candidates if folder not in in_use]


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Open a snapshot of a committed warehouse or a directory of ``<table>.parquet`` datasets."""
    files.require_exists(spark, location)
    snapshot = Warehouse(spark, location).snapshot()
    if snapshot.version:
        return snapshot
    file_names = files.list_names(spark, location)
    tables = {
        name: Stored(table.columns, adopted=[f"{snapshot.root}/{name}.parquet"])
        for name, table in TABLES.items()
        if f"{name}.parquet" in file_names
    }
    return Snapshot(spark, snapshot.root, 0, tables)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a single snapshot of ``location``."""
    tables = open_snapshot(spark, location)
    return [tables[name] for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from ``location`` with its declared schema."""
    return open_snapshot(spark, location)[name]


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {nulls} LIMIT 0")


def _version_prefix(version: int) -> str:
    """Return the write directory prefix, zero-padded so that directories sort by version."""
    return f"write=v{version:010d}"


def _version_file(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"
