"""Erase users' personal data and history from a stored warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numeric import integer_sql
from playledger.functions.times import timestamp_literal
from playledger.operators.joins import join_skewed
from playledger.operators.sizes import split_scan_by_key, is_small
from playledger.schemas import EVENT_STAGING, SONGPLAYS, USERS, TableSpec
from playledger.session import materialize, run_concurrently
from playledger.sources.table import Table
from playledger.sources.warehouse import Warehouse

PERSONAL_TABLES = (EVENT_STAGING, SONGPLAYS, USERS)


def user_id_column(spec: TableSpec) -> Column:
    """Return a table's user id as an integer column: '07' and ' 7' parse to 7, and non-integer strings to null."""
    return (
        F.col("user_id")
        if "user_id" in spec.columns
        else F.expr(integer_sql("userid", "int"))
    )


def last_seen_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each ``user_id`` whose latest event is before the cutoff. Users with no timestamps are excluded."""
    last_seen = events.groupBy(user_id_column(EVENT_STAGING).alias("user_id")).agg(
        F.max("ts").alias("last_seen")
    )
    return (
        last_seen.filter(F.col("last_seen") < timestamp_literal(cutoff))
        .select("user_id")
        .dropna()
    )


def erase_users(
    warehouse: Warehouse, users: DataFrame, extra_tables: Sequence[TableSpec] = ()
) -> list[str]:
    """Delete each ``user_id`` in ``users`` from the ``PERSONAL_TABLES``, including their quarantined rows.

    Any ``extra_tables`` with a user column are processed too. Other rows keep their values and ids.
    Each table is updated in one commit, and only if it has a matching row, so the job is idempotent.
    Event staging is processed last, so a user list derived from it is unchanged after an interruption.
    If the list is small enough to broadcast, the remaining rows are rewritten without a shuffle.

    Superseded files written by this application are deleted. Directories from earlier runs are returned:
    the erasure is complete only once they are expired. Streaming checkpoints and malformed lines with
    no identifiable user are not searched.
    """
    erased_ids = materialize(
        users.select(F.col("user_id").alias("erased_id")).dropna().distinct()
    )
    can_broadcast = is_small(erased_ids)

    def erase_from(table: Table) -> list[str]:
        def join_erased_ids(df: DataFrame, how: str) -> DataFrame:
            keyed_df = df.withColumn("erased_id", user_id_column(table.spec))
            return join_skewed(
                keyed_df,
                F.broadcast(erased_ids) if can_broadcast else erased_ids,
                ["erased_id"],
                how,
            )

        def exclude_erased_users(df: DataFrame) -> DataFrame:
            user_col = "user_id" if "user_id" in df.columns else "userid"
            return join_erased_ids(
                split_scan_by_key(df, user_col) if can_broadcast else df, "left_anti"
            )

        if (
            table.exists()
            and not join_erased_ids(table.all_versions(), "left_semi").isEmpty()
        ):
            table.compact(keep=exclude_erased_users, gather=not can_broadcast)
        return table.purge()

    derived_specs = [
        spec
        for spec in (SONGPLAYS, USERS, *extra_tables)
        if spec.columns.keys() & {"user_id", "userid"}
    ]
    unpurged_dirs = run_concurrently(
        warehouse.spark,
        *(partial(erase_from, warehouse.table(spec)) for spec in derived_specs),
    )
    return [
        path
        for paths in (*unpurged_dirs, erase_from(warehouse.table(EVENT_STAGING)))
        for path in paths
    ]


def count_rows_by_user(warehouse: Warehouse) -> DataFrame:
    """Count rows per ``user_id`` in each of the ``PERSONAL_TABLES``, with one column named after each table."""
    events, plays, users = (
        warehouse.table(spec)
        .read()
        .select(
            user_id_column(spec).alias("user_id"), F.lit(spec.name).alias("table_name")
        )
        for spec in PERSONAL_TABLES
    )
    counts = (
        F.count_if(F.col("table_name") == spec.name).alias(spec.name)
        for spec in PERSONAL_TABLES
    )
    return events.union(plays).union(users).dropna().groupBy("user_id").agg(*counts)
