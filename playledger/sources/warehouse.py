"""A warehouse of tables stored under one root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.schemas import CORE_TABLES, ERROR_TABLES, TableSpec
from playledger.session import run_concurrently, create_scratch_folder
from playledger.sources import catalog, filesystem
from playledger.sources.journal import Journal
from playledger.sources.table import Table

_NAMED_TABLES = {spec.name: spec for spec in CORE_TABLES + ERROR_TABLES}
_temp_view_lock = Lock()


@dataclass(frozen=True)
class Warehouse:
    """A set of tables with all data and metadata stored under one folder, so any application can open it."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, table: TableSpec | str) -> Table:
        """Look up a table by spec or, for staging, star schema and error tables, by name."""
        spec = _NAMED_TABLES[table] if isinstance(table, str) else table
        return Table(
            self.spark,
            f"{self.folder}/{spec.name}",
            spec,
            self._register if spec in CORE_TABLES else None,
        )

    def publish(self, database: str) -> None:
        """Register the staging and star schema tables in the catalog as ``<database>.<table>``.

        Other sessions can then read them without this library. The database name is persisted, and every
        later load and reset updates the catalog.
        """
        catalog.create_database(self.spark, database, f"{self.folder}/catalog")
        self.journal("catalog").add(database)
        self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Resync a published warehouse's catalog entries, e.g. if a job failed right after a commit."""
        for spec in CORE_TABLES:
            self._register(self.table(spec))

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as stored."""
        table = self.table(spec)
        return table.read_batches([table.replace(df)])

    def journal(self, job_name: str) -> Journal:
        """Return the journal for job state that is not tied to a single table."""
        return Journal(self.spark, f"{self.folder}/jobs/{job_name}")

    def new_load_id(self, purpose: str) -> int:
        """Allocate a load id, used to tag the load's staged rows and errors."""
        return self.journal("loads").add({"purpose": purpose})

    def reset(self) -> list[str]:
        """Drop any existing staging and star schema tables and recreate them empty. Other tables are unaffected.

        Files written by this application are deleted immediately. Folders from earlier runs are returned for cleanup.
        """
        self.journal("etl").add(None)
        tables = [self.table(spec) for spec in CORE_TABLES]
        for table in tables:
            table.drop()
        return [
            folder
            for table in tables
            for folder in table.create(if_not_exists=False).purge()
        ]

    def sql(self, query: str, extra_tables: Sequence[TableSpec] = ()) -> DataFrame:
        """Run a SQL query against the current staging, star schema and error tables, plus any ``extra_tables``."""
        tables = map(self.table, (*_NAMED_TABLES.values(), *extra_tables))
        return run_sql(
            self.spark,
            {table.spec.name: table.read() for table in tables if table.exists()},
            query,
        )

    def summary(self, specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
        """Return one row per stored table with its row, distinct key and null value counts."""
        summaries = run_concurrently(
            self.spark, *(partial(self._summarize, spec) for spec in specs)
        )
        return reduce(DataFrame.unionByName, summaries)

    def describe(self, specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
        """Return one row per column of each table, with its data type and the table's row count."""
        return reduce(DataFrame.unionByName, [self._describe(spec) for spec in specs])

    def set_aside(self, specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
        """Count rejected rows by table, offending column and problem."""
        rejected_dfs = [
            self.table(spec)
            .rejected()
            .selectExpr(f"'{spec.name}' AS table_name", "column_name", "problem")
            for spec in specs
        ]
        by_cause = reduce(DataFrame.unionByName, rejected_dfs).groupBy(
            "table_name", "column_name", "problem"
        )
        return by_cause.agg(F.count("*").alias("n_rows"))

    def obsolete_folders(self) -> list[str]:
        """List folders no longer referenced by any table. Those from earlier runs are left to a retention job."""
        names = filesystem.list_names(self.spark, self.folder)
        return [
            folder
            for name in names
            for folder in self.table(TableSpec(name, {})).obsolete_folders()
        ]

    def _register(self, table: Table) -> None:
        if database := self.journal("catalog").latest()[1]:
            catalog.create_database(self.spark, database, f"{self.folder}/catalog")
            catalog.register(table, database)

    def _summarize(self, spec: TableSpec) -> DataFrame:
        return summarize(self.table(spec).read(), spec)

    def _describe(self, spec: TableSpec) -> DataFrame:
        df = self.table(spec).read()
        map_args = ", ".join(
            f"'{name}', '{data_type}'" for name, data_type in df.dtypes
        )
        return df.agg(F.count("*").alias("n_rows")).selectExpr(
            f"'{spec.name}' AS table_name",
            f"explode(map({map_args})) AS (column_name, data_type)",
            "n_rows",
        )


def summarize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a single row with the table's name and its row, distinct key and null value counts."""
    null_count_expr = " + ".join(
        f"CAST(`{name}` IS NULL AS int)" for name in spec.columns
    )
    return df.selectExpr(
        f"'{spec.name}' AS table_name",
        "count(*) AS n_rows",
        f"count(DISTINCT {', '.join(spec.key)}) AS n_keys",
        f"coalesce(sum({null_count_expr}), 0) AS n_nulls",
    )


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Run a Spark SQL query against named DataFrames, preserving the session's existing temporary views."""
    with _temp_view_lock:
        existing_names = filter(spark.catalog.tableExists, tables)
        saved_views = {
            name: spark.table(name)
            for name in existing_names
            if spark.catalog.getTable(name).isTemporary
        }
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return spark.sql(query)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in saved_views.items():
                df.createTempView(name)
