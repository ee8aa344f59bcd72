"""Compare star schema tables between two warehouse builds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.codebook import Codebook
from playledger.operators.joins import find_hot_keys
from playledger.operators.sizes import is_small, estimate_task_count
from playledger.schemas import (
    PLAY_NATURAL_KEY,
    LOW_CARDINALITY_COLUMNS,
    SONGPLAYS,
    STAR_TABLES,
    TableSpec,
)
from playledger.sources.warehouse import Warehouse

KEY_COLUMNS = (*PLAY_NATURAL_KEY, "artist_id")


def diff_star_tables(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per table and key that was 'added', 'removed' or 'changed', with old and new row counts.

    A key is unchanged if both sides have the same rows for it, including duplicates. Plays are matched by natural
    key (time, user, session and song), since surrogate keys differ between builds. Neither warehouse is modified.
    """
    return reduce(
        DataFrame.union, (_diff_table(spec, old, new) for spec in STAR_TABLES)
    )


def _diff_table(spec: TableSpec, old: Warehouse, new: Warehouse) -> DataFrame:
    """Diff one table by counting identical rows, which avoids join fan-out on duplicate keys.

    Rows are shuffled once, by key, with low-cardinality strings dictionary-encoded. If there is a hot key,
    they are first aggregated by all compared columns, which mitigates skew at the cost of a second shuffle.
    """
    key = PLAY_NATURAL_KEY if spec is SONGPLAYS else spec.key
    compare_columns = [name for name in spec.columns if name != spec.identity]
    old_df, new_df = (
        warehouse.table(spec).read().select(compare_columns) for warehouse in (old, new)
    )
    combined = old_df.withColumn("is_old", F.lit(True)).union(
        new_df.withColumn("is_old", F.lit(False))
    )
    encoded = Codebook.of(
        combined, LOW_CARDINALITY_COLUMNS if spec is SONGPLAYS else ()
    ).encode(combined)
    if not is_small(combined) and not find_hot_keys(combined, F.xxhash64(*key)):
        encoded = encoded.repartition(estimate_task_count(combined), *key)
    key_counts = (
        encoded.groupBy(encoded.drop("is_old").columns)
        .agg(F.expr("count_if(is_old) AS was"), F.expr("count_if(NOT is_old) AS now"))
        .groupBy(*key)
        .agg(
            F.expr("sum(was) AS n_old"),
            F.expr("sum(now) AS n_new"),
            F.expr("bool_or(was != now) AS differs"),
        )
    )
    return key_counts.filter("differs").selectExpr(
        f"'{spec.name}' AS table_name",
        *(
            (
                name
                if name in key
                else f"CAST(NULL AS {SONGPLAYS.columns[name]}) AS {name}"
            )
            for name in KEY_COLUMNS
        ),
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change",
        "n_old",
        "n_new",
    )
