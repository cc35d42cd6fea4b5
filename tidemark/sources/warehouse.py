"""The Parquet warehouse: create, register, read and rewrite its tables.

A table is a list of folders, written down in versions:

* a base folder with the whole table as it was first adopted or created, and
* one folder for each month rewritten since (the dimension has no months).

A load writes only the months it changes into a new folder, and then one small
version file that names them. The version file is what commits the change: a
run that stops before it leaves the table as it was, and a reader that opened
an earlier version keeps its files, which are never overwritten. A month that
has no rows left is listed without a folder. Existing Parquet tables are
adopted where they lie, so that opening a warehouse copies nothing.

Each opened table is registered as a view in the warehouse's own database, so
that other sessions read its current contents.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import REPORT_SPEC, WAREHOUSE_SPECS, TableSpec
from tidemark.session import new_work_dir

PARTITION = "partition_month"
DEFAULT_DATABASE = "tidemark_warehouse"
VERSION = "version long, month date, path string"
#: A version's number and its folders: the base under None, then changed months.
Version = tuple[int, dict[dt.date | None, str | None]]


def _next_month(month: dt.date) -> dt.date:
    return dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)


def in_months(column: str, months: list[dt.date]) -> Column:
    """Whether a date lies in one of ``months``, as ranges that reach the Parquet scan."""
    out = F.lit(False)
    for month in months:
        out = out | ((F.col(column) >= F.lit(month)) & (F.col(column) < F.lit(_next_month(month))))
    return out


def months_of(rows: DataFrame, date_column: str) -> list[dt.date]:
    """The distinct months of a date column: one row for each month reaches the driver."""
    month = F.trunc(F.col(date_column), "month")
    return sorted(r[0] for r in rows.select(month).where(month.isNotNull()).distinct().collect())


class VersionedTable:
    """One table at one folder, read and rewritten by versions."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def _parts(self) -> Version:
        """The latest version."""
        try:
            rows = self.spark.read.schema(VERSION).option("recursiveFileLookup", "true").parquet(
                os.path.join(self.path, "_versions"))
        except AnalysisException:
            return -1, {}
        latest = rows.groupBy("version").agg(F.collect_list(F.struct("month", "path")).alias("parts"))
        for row in latest.orderBy(F.desc("version")).limit(1).collect():
            return row["version"], {part["month"]: part["path"] for part in row["parts"]}
        return -1, {}

    def exists(self) -> bool:
        return self._parts()[0] >= 0

    def _commit(self, version: int, parts: dict[dt.date | None, str | None]) -> None:
        rows = F.array(*[F.struct(F.lit(version).cast("long").alias("version"), F.lit(month).cast("date").alias("month"),
                                  F.lit(path).cast("string").alias("path")) for month, path in parts.items()])
        self.spark.range(0, 1, 1, 1).select(F.inline(rows)).write.parquet(
            os.path.join(self.path, "_versions", f"{version:012d}-{uuid.uuid4().hex}"))

    def _write(self, rows: DataFrame, by_month: bool) -> str:
        folder = os.path.join(self.path, "data", uuid.uuid4().hex)
        keys = list(self.spec.keys)
        rows = rows.select(*self.spec.columns)
        if not by_month:
            rows.sortWithinPartitions(*keys).write.parquet(folder)
            return folder
        bucket = F.pmod(F.xxhash64(keys[0]), F.lit(8))
        rows = rows.withColumn(PARTITION, F.trunc(F.col(self.spec.date_column), "month"))
        rows.repartition(PARTITION, bucket).sortWithinPartitions(PARTITION, *keys).write.partitionBy(PARTITION).parquet(folder)
        return folder

    def adopt(self, source: DataFrame | str) -> None:
        """Begin with a Parquet table that stays where it lies, or with a frame's rows."""
        self._commit(0, {None: source if isinstance(source, str) else self._write(source, False)})

    def prepare(self, months: list[dt.date] | None, rows: DataFrame, current: Version | None = None) -> Version:
        """Write ``rows`` in place of those of ``months``, or of all, as a version that isn't current yet.

        ``read`` shows it and ``commit`` makes it current. A caller that knows the
        ``current`` version saves looking it up.
        """
        version, parts = current or self._parts()
        if months is None:
            return version + 1, {None: self._write(rows, False)}
        if not months:
            return version, parts
        folder = self._write(rows.where(in_months(self.spec.date_column, months)), True)
        try:
            written = {r[0] for r in self._read_months(folder).select(PARTITION).distinct().collect()}
        except AnalysisException:
            written = set()
        return version + 1, parts | {m: folder if m in written else None for m in months}

    def commit(self, prepared: Version) -> None:
        """Make a prepared version current."""
        self._commit(*prepared)

    def replace(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self.commit(self.prepare(None, rows))

    def rewrite(self, months: list[dt.date], rows: DataFrame) -> None:
        """Replace the rows of ``months`` with ``rows``; without months nothing happens."""
        if months:
            self.commit(self.prepare(months, rows))

    def _read_months(self, folder: str) -> DataFrame:
        schema = T.StructType([*self.spec.schema.fields, T.StructField(PARTITION, T.DateType())])
        return self.spark.read.schema(schema).parquet(folder)

    def read(self, version: Version | None = None) -> DataFrame:
        """The table as of now, or of ``version``. Later rewrites don't change what this frame reads."""
        parts = dict((version or self._parts())[1])
        rows = self.spark.read.schema(self.spec.schema).parquet(parts.pop(None))
        if parts:
            rows = rows.where(~in_months(self.spec.date_column, sorted(parts)))
        for folder in sorted({path for path in parts.values() if path}):
            own = sorted(m for m, path in parts.items() if path == folder)
            rows = rows.unionByName(self._read_months(folder).where(F.col(PARTITION).isin(own)).drop(PARTITION))
        return rows.select(*self.spec.columns)

    def register(self, name: str, version: Version | None = None) -> None:
        """Point the permanent view ``name`` at the current contents, which a caller may know as ``version``."""
        parts = dict((version or self._parts())[1])
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.spec.schema.fields)
        base, date = parts.pop(None), self.spec.date_column
        listed = ", ".join(f"DATE'{m}'" for m in sorted(parts))
        kept = f" WHERE trunc(`{date}`, 'month') NOT IN ({listed})" if parts else ""
        selects = [f"SELECT {columns} FROM parquet.`{base}`{kept}"]
        for folder in sorted({path for path in parts.values() if path}):
            own = ", ".join(f"DATE'{m}'" for m, path in sorted(parts.items()) if path == folder)
            selects.append(f"SELECT {columns} FROM parquet.`{folder}` WHERE {PARTITION} IN ({own})")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}")


class Warehouse:
    """The warehouse tables at one location, or those of them that a job needs."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None,
                 names: tuple[str, ...] = tuple(WAREHOUSE_SPECS)):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"tidemark_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        self.tables = {n: VersionedTable(spark, self.path(n), WAREHOUSE_SPECS[n]) for n in names}

    def path(self, name: str) -> str:
        return os.path.join(self.location, name)

    def open(self, seed: dict[str, DataFrame | str] | None = None) -> "Warehouse":
        """Create absent tables, empty or from ``seed`` (rows, or the path of a table to adopt), and register all."""
        catalog = os.path.join(self.location, "_catalog")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{catalog}'")
        for name, table in self.tables.items():
            if not table.exists():
                rows = (seed or {}).get(name)
                table.adopt(self.spark.createDataFrame([], table.spec.schema) if rows is None else rows)
            self._register(name)
        return self

    def _register(self, name: str, version: Version | None = None) -> None:
        self.tables[name].register(f"`{self.database}`.`{name}`", version)

    def versions(self) -> dict[str, Version]:
        """The current version of every table."""
        return {name: table._parts() for name, table in self.tables.items()}

    def commit(self, name: str, prepared: Version) -> None:
        """Make a table's prepared version current."""
        self.tables[name].commit(prepared)
        self._register(name, prepared)

    def table(self, name: str) -> DataFrame:
        """Current contents of a warehouse table."""
        return self.tables[name].read()

    def rewrite_months(self, name: str, months: list[dt.date], rows: DataFrame) -> None:
        """Replace the rows of ``months``; they may end up without any."""
        self.tables[name].rewrite(months, rows)
        self._register(name)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a whole table (used for the small dimension)."""
        self.tables[name].replace(rows)
        self._register(name)


class Log:
    """Rows that are only ever added, kept beside a warehouse's tables."""

    def __init__(self, wh: Warehouse, name: str, schema: str):
        self.spark, self.schema = wh.spark, schema
        self.path = os.path.join(wh.location, "_logs", name)

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows and return all, those of before included."""
        rows.write.mode("append").parquet(self.path)
        return self.read()


def open_warehouse(spark: SparkSession, location: str, seed: dict[str, DataFrame | str] | None = None,
                   database: str | None = None, names: tuple[str, ...] = tuple(WAREHOUSE_SPECS)) -> Warehouse:
    """Create the tables at ``location`` if absent and register them."""
    return Warehouse(spark, location, database, names).open(seed)


def write_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Used both for result tables (summaries, quarantine lists) and to cut a
    long lineage at a shared folder, which survives the loss of executors.
    """
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_report(spark: SparkSession, report: DataFrame, extract_path: str | None = None,
                   view_name: str = "vw_grc_exception_report") -> DataFrame:
    """Write the report as an extract that can be refreshed by month, and publish it as a view."""
    extract = VersionedTable(spark, extract_path or new_work_dir(spark, "extracts/exception_report"), REPORT_SPEC)
    extract.adopt(report)
    rows = extract.read()
    rows.createOrReplaceTempView(view_name)
    return rows
