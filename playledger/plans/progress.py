"""Watermarks that track how much of a staging table a derived table has processed.

Staging IDs increase from load to load, so a watermark is a single ID. It is stored with the derived
table and committed together with the rows produced from the processed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.sources.table import Table

# Start at the minimum bigint because imported rows may have any ID.
_INITIAL_WATERMARK = -(2**63)


def get_latest_watermarks(staging: Table) -> dict[str, int]:
    """Return the watermarks that mark all currently staged rows as processed."""
    return {
        _watermark_key(staging): max(
            (batch.next_id for batch in staging.batches()), default=0
        )
    }


def read_processed_rows(staging: Table, target: Table) -> DataFrame:
    """Return the staged rows that ``target`` has already processed."""
    return staging.read().filter(
        F.col("id") < target.marks().get(_watermark_key(staging), _INITIAL_WATERMARK)
    )


def read_unprocessed_rows(
    staging: Table, target: Table
) -> tuple[DataFrame, dict[str, int]] | None:
    """Return the staged rows ``target`` has not processed and the watermarks to commit, or None if up to date."""
    key = _watermark_key(staging)
    watermark = target.marks().get(key, _INITIAL_WATERMARK)
    batches = [batch for batch in staging.batches() if batch.next_id > watermark]
    if not batches:
        return None
    return staging.read_batches(batches, extras=True).filter(
        F.col("id") >= watermark
    ), {key: batches[-1].next_id}


def _watermark_key(staging: Table) -> str:
    return f"read/{staging.spec.name}/{staging.generation()}"
