"""Streaming file sources and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playledger.schemas import TableSpec, to_ddl
from playledger.session import scratch_scope
from playledger.sources.filesystem import escape_glob
from playledger.sources.table import Table

# Limits how much data is reprocessed after a failure while catching up on a backlog.
DEFAULT_LIMIT = {"maxBytesPerTrigger": str(256 * 1024**3)}
# By default Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def create_file_reader(
    spark: SparkSession, limit: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader with no file age cutoff. ``limit`` holds micro-batch size options."""
    return spark.readStream.options(
        recursiveFileLookup="true",
        maxFileAge=_UNLIMITED_FILE_AGE,
        **(limit or DEFAULT_LIMIT),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    limit: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files arriving under a folder."""
    # A file stream needs a folder or a glob; braces make a glob that matches just this path.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return (
        create_file_reader(spark, limit)
        .schema(to_ddl(columns))
        .parquet(f"{parent}{slash}{{{name}}}")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its batch id. Spark replays an interrupted batch with the same id and rows."""

    rows: DataFrame
    number: int
    stream: str
    folder: str

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` idempotently, committing the batch id with it so that replays are skipped."""
        if not self.is_in(table):
            table.append(df, marks={self.stream: self.number})

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.marks().get(self.stream, -1) >= self.number

    def memory(self, spec: TableSpec) -> Table:
        """Return a state table that is private to the stream and shares its checkpoint's lifetime."""
        return Table(self.rows.sparkSession, f"{self.folder}/{spec.name}", spec)


def start(
    stream_df: DataFrame,
    table: Table,
    name: str,
    transform: Callable[[MicroBatch], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and appends the result exactly once.

    The checkpoint is stored under the table's folder by stream name, so a restarted stream resumes
    unless the table was dropped in between. With a trigger interval in ``every``, such as '5 minutes',
    the query runs until stopped; otherwise it processes all available data and terminates.
    """
    folder = f"{table.folder}/streams/{table.create().generation()}/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, f"stream/{name}", folder)
        if batch.is_in(table):
            # A replayed batch must still be executed for Spark to rebuild a stateful query's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                batch.append_once(table, transform(batch))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
