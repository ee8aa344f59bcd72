"""Reports on records rejected by previous loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_many_to_many, join_skewed

RECORD_KEY = ["load_id", "filename", "line_number"]

# Report truncation settings, in characters: the start position and length of the displayed file
# path substring, and the maximum lengths of a value and a reason.
FILE_START = 14
FILE_WIDTH = 20
VALUE_WIDTH = 16
REASON_WIDTH = 48


def error_report(
    errors: DataFrame, details: DataFrame, *, per_record: bool = False
) -> DataFrame:
    """Return the rejected values and error reasons for each failed load, truncated for display.

    By default, each value is paired with every reason from the same load. With ``per_record``, it is
    paired only with its own record's reason, and the full filename is shown.
    """
    join_keys = RECORD_KEY if per_record else ["load_id"]
    values = details.select(
        *join_keys,
        (
            F.col("filename")
            if per_record
            else F.substring("filename", FILE_START, FILE_WIDTH)
        ).alias("file"),
        F.col("line_number").alias("line"),
        F.substring("value", 1, VALUE_WIDTH).alias("value"),
    )
    reasons = errors.select(
        *join_keys, F.substring("err_reason", 1, REASON_WIDTH).alias("err_reason")
    )
    return join_many_to_many(values, reasons, join_keys).select(
        "load_id", "file", "line", "value", "err_reason"
    )


def error_causes(errors: DataFrame, details: DataFrame) -> DataFrame:
    """Count failed records and loads by column and reason, with an example rejected value."""
    causes = errors.select(
        *RECORD_KEY, "column_name", F.rtrim("err_reason").alias("err_reason")
    ).distinct()
    values = details.groupBy(RECORD_KEY).agg(
        F.min(F.rtrim("value")).alias("value"), F.lit(True).alias("has_detail")
    )
    return (
        join_skewed(causes, values, RECORD_KEY, "left")
        .groupBy("column_name", "err_reason")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("load_id").alias("n_loads"),
            F.count_if(F.isnull("has_detail")).alias("n_without_detail"),
            F.min("value").alias("example_value"),
        )
    )
