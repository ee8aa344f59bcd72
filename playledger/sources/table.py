"""A table stored as Parquet folders, each written by Spark and committed atomically.

Spark's built-in append and overwrite are not atomic. Here each write goes to a new folder and becomes
visible only once a journal entry references it. A failure therefore leaves either the old version or
the new one, and a retried job can check whether its write was committed. A table supports only one
writer at a time.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playledger.operators.constraints import (
    REJECTION,
    REJECTION_TYPE,
    schema_guarantees_constraints,
    conform,
)
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import first_per_group
from playledger.schemas import TableSpec, to_ddl
from playledger.session import single_row_df
from playledger.sources import filesystem, partitioning
from playledger.sources.journal import Journal
from playledger.sources.partitioning import KEPT, OUTCOME, REJECTED

# Tombstone flag: in a merged (upsert) table, a row with this flag set deletes its key.
REMOVED = "removed"
# Batch count that triggers compaction of small recent batches, bounding journal entry size and read cost.
MAX_UNMERGED_BATCHES = 16
# Maps each batch list in the table state to the field that holds its entries' row counts.
_ROW_COUNT_FIELDS = {"batches": "n_rows", "rejected": "n_rejected"}

# Batches written by this application, keyed by folder.
_own_batches: dict[str, filesystem.ManagedFolder] = {}


class RejectedRowsError(RuntimeError):
    """A strict write found invalid rows. They are quarantined for inspection, and no rows were added."""


class MissingTableError(LookupError):
    """The table was never created, or was dropped."""


@dataclasses.dataclass(frozen=True)
class Batch:
    """Metadata for a single write.

    Attributes:
        follows: The latest journal version at the start of the write.
        next_id: A value greater than every id in the table, including this batch.
    """

    name: str
    follows: int
    n_rows: int
    n_rejected: int
    next_id: int


class Table:
    """A warehouse table and the rows rejected while writing to it.

    ``on_change`` is called with the table after each journal entry is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        on_change: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._journal = Journal(spark, f"{folder}/journal")
        self._on_change = on_change

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self._journal.latest()[1] is not None

    def create(self, if_not_exists: bool = True) -> Table:
        """Create an empty table."""
        version, state = self._journal.latest()
        if state is None:
            self._note(_new_state(version), after=version)
        elif not if_not_exists:
            raise FileExistsError(f"Table {self.spec.name} exists already.")
        return self

    def drop(self) -> None:
        """Drop the table if it exists. Its data folders are then listed in ``obsolete_folders``."""
        version, state = self._journal.latest()
        if state is not None:
            self._note(None, after=version)

    def read(
        self,
        *,
        days: Collection[date] | None = None,
        where: Column | None = None,
        extras: bool = False,
    ) -> DataFrame:
        """Read the current snapshot. ``days`` prunes the scan to the given dates of ``dated_by``.

        Both filters are pushed down to every scan. In a merged table, a filter that matches a row must
        therefore also match all later versions of that row.
        """
        predicate = F.lit(True) if where is None else where
        if days is not None:
            predicate &= partitioning.day_filter(self.spec, days)
        return self._declared(self._current(self.batches(), predicate), extras)

    def read_batches(
        self, batches: Sequence[Batch], *, extras: bool = False
    ) -> DataFrame:
        """Read the rows added by the given batches."""
        return self._declared(self._scan_kept(batches), extras)

    def changed_since(self, old_batches: Sequence[Batch]) -> DataFrame:
        """Return rows of the ``old_batches`` snapshot that have no identical current row (null-safe).

        Batches are immutable, so unless the table is merged, only batches that are no longer part of it
        can contain such rows.
        """
        current = self.batches()
        candidates = (
            old_batches
            if self.spec.merged
            else [batch for batch in old_batches if batch not in current]
        )
        return join_skewed(
            self.read_version(candidates),
            self.read_version(current),
            list(self.spec.columns),
            "left_anti",
        )

    def read_version(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the snapshot made up of the given ``batches``."""
        return self._declared(self._current(batches), extras=False)

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their ``problem``, ``column_name``, ``value`` and ``err_reason``.

        ``record`` holds the full raw text of a record rejected during a load.
        """
        rejected_df = self._scan_rejected(self._state()["rejected"])
        columns = [name for name in self.spec.columns if name != self.spec.identity]
        return rejected_df.select(
            *self.spec.extras, f"{REJECTION}.*", F.struct(*columns).alias("row")
        )

    def batches(self) -> list[Batch]:
        """Return the batches in the current snapshot, oldest first."""
        return [Batch(**batch) for batch in self._state()["batches"]]

    def marks(self) -> dict[str, int]:
        """Return the progress markers committed by jobs, or an empty dict if the table does not exist."""
        state = self._journal.latest()[1]
        return state["marks"] if state else {}

    def append(
        self,
        rows: DataFrame,
        *,
        strict: bool = False,
        keep_ids: bool = False,
        marks: Mapping[str, int] | None = None,
    ) -> Batch:
        """Append rows, creating the table if needed. In a merged table, rows are upserted by key."""
        state = self._journal.latest()[1] or _new_state(0)
        to_compact = {
            key: _select_entries_to_compact(state[key], field)
            for key, field in _ROW_COUNT_FIELDS.items()
        }
        if any(to_compact.values()):
            self._rewrite(to_compact)
        return self.commit(
            self.write(rows, keep_ids=keep_ids), strict=strict, marks=marks
        )

    def replace(
        self, rows: DataFrame, *, strict: bool = False, keep_ids: bool = False
    ) -> Batch:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self.commit(
            self.write(rows, keep_ids=keep_ids), strict=strict, replace=True
        )

    def compact(
        self,
        keep: Callable[[DataFrame], DataFrame] | None = None,
        *,
        gather: bool = True,
    ) -> Batch:
        """Compact the table and its rejected rows into one batch of well-sized files, preserving values and ids.

        If ``keep`` is given, only the rows it returns are retained. With ``gather=False`` rows are not
        shuffled and stay in their input partitions.
        """
        state = self._state()
        return self._rewrite(
            {key: state[key] for key in _ROW_COUNT_FIELDS}, keep, gather
        )

    def all_versions(self) -> DataFrame:
        """Return every row in the table's live files, whether current, superseded by an upsert or rejected."""
        return self._scan_kept(self.batches()).unionByName(
            self._scan_rejected(self._state()["rejected"])
        )

    def unless_set_aside(self, rows: DataFrame) -> DataFrame:
        """Filter out rows that were already rejected with the same source, values and reason."""
        entries = self._state()["rejected"]
        if not entries:
            return rows
        join_keys = [
            name for name in self._stored_columns() if name != self.spec.identity
        ]
        return join_skewed(
            self._as_stored(rows),
            self._scan_rejected(entries).select(join_keys),
            join_keys,
            "left_anti",
        )

    def write(
        self, rows: DataFrame, *, keep_ids: bool = False, gather: bool | None = None
    ) -> Batch:
        """Write an uncommitted batch, quarantining invalid rows in the same pass.

        Columns are matched by name, case-insensitively, and missing columns are filled with null. Unless
        ``keep_ids`` is set, the identity column gets new values greater than all earlier ids. For
        ``gather``, see ``partitioning.distribute``.
        """
        version, state = self._journal.latest()
        first_id = state["next_id"] if state else 0
        name = f"{version + 1:010d}-{uuid.uuid4().hex[:12]}"
        _own_batches[self._batch_folder(name)] = filesystem.ManagedFolder(
            self.spark, self._batch_folder(name)
        )
        rows = rows.withColumnsRenamed(
            {column: column.lower() for column in rows.columns if not column.islower()}
        )
        output_df = partitioning.distribute(
            self._as_stored(rows), self.spec, gather=gather
        )
        if self.spec.identity and not keep_ids:
            # Assign ids after the last shuffle so they stay unique across task retries.
            output_df = output_df.withColumn(
                self.spec.identity, first_id + F.monotonically_increasing_id()
            )

        observation = Observation()
        observed_df = output_df.observe(
            observation,
            F.expr(f"count_if({REJECTION} IS NULL) AS n_rows"),
            F.expr(f"count({REJECTION}) AS n_rejected"),
            F.expr(f"max({self.spec.identity or -1}) + 1 AS next_id"),
        )
        partitioning.write_parquet(
            observed_df,
            self.spec,
            self._batch_folder(name),
            all_kept=schema_guarantees_constraints(rows, self.spec),
        )
        metrics = observation.get
        return Batch(
            name,
            version,
            metrics["n_rows"],
            metrics["n_rejected"],
            max(first_id, metrics["next_id"] or 0),
        )

    def commit(
        self,
        batch: Batch,
        *,
        strict: bool = False,
        replace: bool = False,
        marks: Mapping[str, int] | None = None,
    ) -> Batch:
        """Atomically commit a written batch and the job's progress ``marks``.

        With ``strict``, a batch containing rejected rows commits only those rows and raises. They are
        superseded by the next attempt, which is a batch with the same ``load`` marker.
        """
        version, state = self._journal.latest()
        if version != batch.follows:
            raise FileExistsError(
                f"Table {self.spec.name} was changed by another writer; run the job again."
            )
        state = state or _new_state(version)
        validation_failed = strict and batch.n_rejected > 0
        load_id = (marks or {}).get("load")
        if load_id is not None:
            state["rejected"] = [
                entry
                for entry in state["rejected"]
                if entry.get("refused_load") != load_id
            ]
        if batch.n_rejected:
            state["rejected"].append(
                {**vars(batch), "refused_load": load_id if validation_failed else None}
            )
        if not validation_failed:
            state["batches"] = ([] if replace else state["batches"]) + (
                [vars(batch)] if batch.n_rows else []
            )
            state["next_id"] = batch.next_id
            state["marks"].update(marks or {})
        self._note(state, after=version)
        if validation_failed:
            raise RejectedRowsError(
                f"{batch.n_rejected} rows do not fit {self.spec.name}; see its rejected rows."
            )
        return batch

    def data_folder(self, batch: Batch) -> str:
        """Return the plain Parquet folder that holds a batch's accepted rows."""
        return self._outcome_folder(batch.name, KEPT)

    def generation(self) -> int:
        """Return the generation number, which changes when the table is dropped and recreated."""
        return self._state()["generation"]

    def obsolete_folders(self) -> list[str]:
        """List folders from dropped, replaced or uncommitted writes, safe to delete while no job is running."""
        state = self._journal.latest()[1] or _new_state(0)
        live_folders = {self.data_folder(Batch(**batch)) for batch in state["batches"]}
        live_folders |= {
            self._outcome_folder(entry["name"], REJECTED) for entry in state["rejected"]
        }
        obsolete = []
        for entry in filesystem.list_names(self.spark, f"{self.folder}/data"):
            folder = f"{self.folder}/data/{entry}"
            names = filesystem.list_names(self.spark, folder)
            partitions = {
                f"{folder}/{name}" for name in names if name.startswith(OUTCOME)
            }
            obsolete += (
                sorted(partitions - live_folders)
                if partitions & live_folders
                else [folder]
            )
        return obsolete

    def rows_in_files(self) -> DataFrame:
        """Return the accepted rows in all data files, whether current, replaced, dropped or uncommitted."""
        entries = filesystem.list_names(self.spark, f"{self.folder}/data")
        names = (entry.removeprefix("batch=") for entry in entries)
        written_names = [
            name
            for name in names
            if filesystem.exists(self.spark, self._outcome_folder(name, KEPT))
        ]
        return self._declared(self._scan(written_names, KEPT), extras=False)

    def purge(self) -> list[str]:
        """Delete the ``obsolete_folders`` written by this application and return those from earlier runs."""
        remaining = []
        for folder in self.obsolete_folders():
            parent, _, partition = folder.rpartition("/")
            if folder in _own_batches:
                _own_batches.pop(folder).remove()
            elif parent in _own_batches:
                _own_batches[parent].remove(partition)
            else:
                remaining.append(folder)
        return remaining

    def _rewrite(
        self,
        to_compact: dict[str, list[dict]],
        keep: Callable[[DataFrame], DataFrame] | None = None,
        gather: bool = True,
    ) -> Batch:
        """Compact the given trailing entries of the state's ``batches`` and ``rejected`` lists into one batch."""
        version, state = self._journal.latest()
        batches = [Batch(**entry) for entry in to_compact["batches"]]
        # Tombstones must be retained as long as an older batch remains.
        df = (
            self._current(batches)
            if to_compact["batches"] == state["batches"]
            else self._changes(batches)
        )
        df = df.unionByName(self._scan_rejected(to_compact["rejected"]))
        batch = self.write(keep(df) if keep else df, keep_ids=True, gather=gather)
        for key, field in _ROW_COUNT_FIELDS.items():
            state[key] = [entry for entry in state[key] if entry not in to_compact[key]]
            state[key] += [vars(batch)] if vars(batch)[field] else []
        self._note(state, after=version)
        return batch

    def _note(self, state: dict | None, after: int) -> None:
        self._journal.add(state, after=after)
        if self._on_change:
            self._on_change(self)

    def _state(self) -> dict:
        state = self._journal.latest()[1]
        if state is None:
            raise MissingTableError(
                f"Table {self.spec.name} does not exist in {self.folder}."
            )
        return state

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        schema = self._stored_columns()
        missing_columns = {
            name: F.expr(f"CAST(NULL AS {schema[name]})")
            for name in schema
            if name not in rows.columns
        }
        conformed_df = conform(rows.withColumns(missing_columns), self.spec)
        return conformed_df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )

    def _current(
        self, batches: Sequence[Batch], predicate: Column | str = "true"
    ) -> DataFrame:
        if not self.spec.merged:
            return self._changes(batches, predicate)
        df = self._scan_kept(batches[:1]).filter(predicate)
        if len(batches) > 1:
            changes_df = self._changes(batches[1:], predicate)
            df = join_skewed(
                df, changes_df.select(*self.spec.key), self.spec.key, "left_anti"
            ).unionByName(changes_df)
        return df.filter(f"{REMOVED} IS NOT TRUE")

    def _changes(
        self, batches: Sequence[Batch], predicate: Column | str = "true"
    ) -> DataFrame:
        df = self._scan_kept(batches).filter(predicate)
        return (
            first_per_group(df, self.spec.key, [F.desc("batch")])
            if self.spec.merged
            else df
        )

    def _scan_kept(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan([batch.name for batch in batches if batch.n_rows], KEPT)

    def _scan_rejected(self, entries: Sequence[dict]) -> DataFrame:
        return self._scan([entry["name"] for entry in entries], REJECTED)

    def _scan(self, batch_names: Sequence[str], outcome: str) -> DataFrame:
        columns = {
            **self._stored_columns(),
            "batch": "string",
            **partitioning.added_columns(self.spec),
        }
        if not batch_names:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
            return single_row_df(self.spark).selectExpr(*null_exprs).limit(0)
        folders = [
            filesystem.escape_glob(self._outcome_folder(name, outcome))
            for name in batch_names
        ]
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", f"{self.folder}/data")
            .parquet(*folders)
        )

    def _stored_columns(self) -> dict[str, str]:
        tombstone_column = {REMOVED: "boolean"} if self.spec.merged else {}
        return {
            **self.spec.columns,
            **self.spec.extras,
            **tombstone_column,
            REJECTION: REJECTION_TYPE,
        }

    def _declared(self, rows: DataFrame, extras: bool) -> DataFrame:
        return rows.select(*(self.spec.extras if extras else ()), *self.spec.columns)

    def _batch_folder(self, name: str) -> str:
        return f"{self.folder}/data/batch={name}"

    def _outcome_folder(self, name: str, outcome: str) -> str:
        return f"{self._batch_folder(name)}/{OUTCOME}={outcome}"


def _new_state(after: int) -> dict:
    return {
        "generation": after + 1,
        "batches": [],
        "rejected": [],
        "next_id": 0,
        "marks": {},
    }


def _select_entries_to_compact(entries: list[dict], size: str) -> list[dict]:
    """Select the trailing entries to compact once the list reaches ``MAX_UNMERGED_BATCHES``.

    The selection starts at the oldest entry no larger than all later ones combined, defaulting to the last two.
    A batch at least doubles whenever it is rewritten, so write amplification is logarithmic.
    """
    if len(entries) < MAX_UNMERGED_BATCHES:
        return []
    sizes = [entry[size] for entry in entries]
    return entries[
        next((i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])), -2) :
    ]
