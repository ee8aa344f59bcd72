"""Register tables in the Spark catalog so that any session can query them by name.

Each table is exposed as a view of its declared columns, over an external table with a partition for each
current batch. Replacing the view switches readers to the next version atomically. Data files are never
modified.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from playledger.functions.json_text import sql_string
from playledger.schemas import to_ddl
from playledger.sources import filesystem
from playledger.sources.partitioning import MONTH
from playledger.sources.table import Table


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create the database for a warehouse folder if it does not exist. Raise if it belongs to another owner."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a database.")
    uri = filesystem.qualified_uri(spark, folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` COMMENT {sql_string(uri)} LOCATION {sql_string(uri)}"
    )
    if spark.catalog.getDatabase(name).description != uri:
        raise FileExistsError(
            f"The database {name} exists and does not belong to this warehouse."
        )


def register(table: Table, database: str) -> None:
    """Sync the catalog with the table's current version. Rerunning completes an interrupted sync."""
    sql, spec = table.spark.sql, table.spec
    view = f"`{database}`.`{spec.name}`"
    external_table = f"`{database}`.`{spec.name}_batches`"
    if not table.exists():
        sql(f"DROP VIEW IF EXISTS {view}")
        return
    sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({to_ddl(spec.columns)}, part string) USING parquet PARTITIONED BY (part) "
        f"LOCATION {_location(table, f'{table.folder}/data')}"
    )
    folders = _folders(table)
    registered_partitions = {
        row[0].removeprefix("part=")
        for row in sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if new_partitions := folders.keys() - registered_partitions:
        clauses = (
            f"PARTITION (part = '{part}') LOCATION {_location(table, folders[part])}"
            for part in new_partitions
        )
        sql(f"ALTER TABLE {external_table} ADD {' '.join(clauses)}")
    columns = ", ".join(f"`{name}`" for name in spec.columns)
    partitions = ", ".join(map(sql_string, folders or [""]))
    sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {external_table} WHERE part IN ({partitions})"
    )
    for part in registered_partitions - folders.keys():
        sql(f"ALTER TABLE {external_table} DROP PARTITION (part = '{part}')")


def _folders(table: Table) -> dict[str, str]:
    """Return the table's current data folders, keyed by a unique partition name."""
    batch_folders = {batch.name: table.data_folder(batch) for batch in table.batches()}
    if not table.spec.clustered:
        return batch_folders
    return {
        f"{name}-{month.removeprefix(f'{MONTH}=')}": f"{folder}/{month}"
        for name, folder in batch_folders.items()
        for month in filesystem.list_names(table.spark, folder)
        if month.startswith(MONTH)
    }


def _location(table: Table, folder: str) -> str:
    return sql_string(filesystem.qualified_uri(table.spark, folder))
