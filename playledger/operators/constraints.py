"""Validate rows against a table's declared types, length limits and required columns.

Parquet enforces none of these, so every write goes through ``conform``. Checks never raise, because
Spark may evaluate an expression on rows that a later join would have dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numeric import integer_sql
from playledger.schemas import TableSpec

REJECTION = "rejection"
REJECTION_TYPE = "struct<problem:string,column_name:string,value:string,err_reason:string,record:string>"

_INTEGER_TYPES = ("smallint", "int", "bigint")


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column.

    Attributes:
        holds: SQL predicate that valid rows satisfy. Like a CHECK constraint, but never null.
        on_record: Whether the column contains a whole raw record. If so, the rejection omits the column name.
    """

    column: str
    problem: str
    reason: str
    holds: str
    on_record: bool = False


def column_rules(
    spec: TableSpec, target: str, source: str, source_type: str
) -> list[Rule]:
    """Build the rules that the source column must satisfy to be stored in the table's target column."""
    target_type = spec.columns[target]
    rules = []
    if target in spec.required:
        rules.append(
            Rule(source, "missing", "A value is required", f"`{source}` IS NOT NULL")
        )
    if source_type != target_type:
        cast_check = f"`{source}` IS NULL OR {_assignment_cast_sql(source, source_type, target_type)} IS NOT NULL"
        problem = (
            "not_integer"
            if source_type == "string" and target_type in _INTEGER_TYPES
            else "overflow"
        )
        rules.append(
            Rule(source, problem, f"Does not fit the type {target_type}", cast_check)
        )
    if target in spec.max_bytes:
        limit = spec.max_bytes[target]
        length_check = f"`{source}` IS NULL OR octet_length(`{source}`) <= {limit}"
        rules.append(
            Rule(source, "too_long", f"Longer than {limit} bytes", length_check)
        )
    return rules


def first_rejection(rules: list[Rule], record: str = "NULL") -> Column:
    """Return a struct with a row's first violated rule and the full offending value, or null if the row is valid.

    ``record`` is a SQL expression for the raw text that the row was parsed from, which the struct also includes.
    """
    cases = []
    for rule in rules:
        column_name = "NULL" if rule.on_record else f"'{rule.column}'"
        value = f"CAST(`{rule.column}` AS string)"
        fields = f"'{rule.problem}', {column_name}, {value}, '{rule.reason}', CAST({record} AS string)"
        cases.append(
            f"WHEN NOT ({rule.holds}) THEN CAST(struct({fields}) AS {REJECTION_TYPE})"
        )
    rejection_sql = f"CASE {' '.join(cases)} END" if cases else "NULL"
    return F.expr(f"CAST({rejection_sql} AS {REJECTION_TYPE})")


def satisfies_constraints(df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate for rows that satisfy the table's constraints, matching columns by name."""
    return F.expr(
        " AND ".join(f"({rule.holds})" for rule in _build_rules(df, spec)) or "true"
    )


def schema_guarantees_constraints(df: DataFrame, spec: TableSpec) -> bool:
    """Return whether the schema alone guarantees that no row can be rejected."""
    return (
        REJECTION not in df.columns and not spec.required and not _build_rules(df, spec)
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid rows, cast to the table's types. Missing and extra columns are allowed."""
    casts = {
        name: F.expr(f"try_cast(`{name}` AS {spec.columns[name]})")
        for name in _mismatched_column_types(df, spec)
    }
    return df.filter(satisfies_constraints(df, spec)).withColumns(casts)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast all rows to the table's types and record each row's first violated rule, if any, in ``rejection``.

    Existing rejections are preserved.
    """
    rejection = first_rejection(_build_rules(df, spec))
    if REJECTION in df.columns:
        rejection = F.coalesce(REJECTION, rejection)
    casts = {
        name: F.expr(_assignment_cast_sql(name, dtype, spec.columns[name]))
        for name, dtype in _mismatched_column_types(df, spec).items()
    }
    return df.withColumns({REJECTION: rejection, **casts})


def _build_rules(df: DataFrame, spec: TableSpec) -> list[Rule]:
    dtypes = dict(df.dtypes)
    return [
        rule
        for name in spec.columns
        if name in dtypes
        for rule in column_rules(spec, name, name, dtypes[name])
    ]


def _mismatched_column_types(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in df.dtypes
        if spec.columns.get(name, dtype) != dtype
    }


def _assignment_cast_sql(name: str, source_type: str, target_type: str) -> str:
    if source_type == "string" and target_type in _INTEGER_TYPES:
        return integer_sql(name, target_type)
    return f"try_cast(`{name}` AS {target_type})"
