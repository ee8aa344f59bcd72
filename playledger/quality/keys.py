"""Audit the star schema's primary and foreign keys, which are declared but not enforced."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.sizes import estimate_task_count
from playledger.schemas import SONGPLAYS, STAR_TABLES, TableSpec

# Each primary key is also a column of the fact table, under the same name.
_KEYS = [spec.key[0] for spec in STAR_TABLES]
_KEY_VALUE_COLUMNS = ["owner", *_KEYS]


def key_problems(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate primary keys, and fact table foreign keys with no matching dimension row.

    Primary and foreign key occurrences are counted together, so each table is read once and no join
    is needed. Play IDs and timestamps are nearly unique, so partial aggregation would hold as many
    values as a task reads. Rows are therefore repartitioned first, with a partition count that scales
    with table size. Hot keys are salted with the input partition ID, and the partial counts are summed.
    """
    n_partitions = max(estimate_task_count(tables[spec.name]) for spec in STAR_TABLES)
    key_counts = (
        reduce(
            DataFrame.unionByName,
            [_extract_key_values(tables[spec.name], spec) for spec in STAR_TABLES],
        )
        .withColumn("part", F.spark_partition_id())
        .repartition(n_partitions, *_KEY_VALUE_COLUMNS, "part")
        .groupBy(*_KEY_VALUE_COLUMNS, "part")
        .agg(
            F.expr("count_if(defines) AS n_defined"),
            F.expr("count_if(NOT defines) AS n_used"),
        )
        .repartition(n_partitions, *_KEY_VALUE_COLUMNS)
        .groupBy(_KEY_VALUE_COLUMNS)
        .agg(F.expr("sum(n_defined) AS n_defined"), F.expr("sum(n_used) AS n_used"))
    )
    owner_index = F.col("owner")
    is_orphan = F.col("n_defined") == 0
    owner_table_name = F.lit([spec.name for spec in STAR_TABLES])[owner_index]
    return key_counts.filter("n_defined != 1").select(
        F.when(is_orphan, SONGPLAYS.name)
        .otherwise(owner_table_name)
        .alias("table_name"),
        F.lit(_KEYS)[owner_index].alias("column_name"),
        F.when(is_orphan, "orphan").otherwise("duplicate").alias("problem"),
        F.coalesce(*(F.col(key).cast("string") for key in _KEYS)).alias("key_value"),
        F.when(is_orphan, F.col("n_used"))
        .otherwise(F.col("n_defined"))
        .alias("n_rows"),
    )


def _extract_key_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot to one row per key value, in its own typed column. ``owner`` is the index of the key's defining table."""
    stack_rows = []
    for owner_index, key in enumerate(_KEYS):
        if spec is SONGPLAYS or key in spec.key:
            value_exprs = (
                name if name == key else f"CAST(NULL AS {SONGPLAYS.columns[name]})"
                for name in _KEYS
            )
            stack_rows.append(
                f"{owner_index}, {key in spec.key}, {', '.join(value_exprs)}"
            )
    return df.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").toDF(
        "owner", "defines", *_KEYS
    )
