"""Helpers to build small inputs and to compare results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playledger.definitions import load_definition
from playledger.schemas import EVENT_STAGING, SONG_STAGING, to_ddl
from playledger.sources.inputs import INPUT_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,5)": pa.decimal128(18, 5),
    "decimal(18,0)": pa.decimal128(18, 0),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_events_df(spark, rows):
    defaults = {
        "page": "NextSong",
        "auth": "Logged In",
        "userid": "1",
        "sessionid": "1",
        "level": "free",
    }
    return make_df(
        spark,
        EVENT_STAGING.columns,
        [{"id": i, **defaults, **row} for i, row in enumerate(rows)],
    )


def make_catalogue_df(spark, rows):
    return make_df(
        spark, SONG_STAGING.columns, [{"id": i, **row} for i, row in enumerate(rows)]
    )


def write_inputs(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_files(folder, contents_by_path):
    for relative_path, text in contents_by_path.items():
        path = Path(folder, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, with floats rounded to nine decimal places."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_duckdb(folder, sql):
    """Run a SQL query in DuckDB against an input folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_reference(folder, name, sql="SELECT * FROM defined"):
    """Run ``sql`` in DuckDB with the named reference query as the CTE ``defined`` and return the rows."""
    return run_duckdb(folder, f"WITH defined AS ({load_definition(name)}) {sql}")[1]


def assert_matches_reference(actual_df, folder, name):
    columns, rows = run_duckdb(folder, load_definition(name))
    assert actual_df.columns == columns
    assert to_multiset(actual_df) == to_multiset(rows)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(function, cases):
    """Run ``function`` on each case in a thread pool and return the futures keyed by case.

    Small Spark jobs spend most of their time waiting, so running them concurrently improves CPU utilisation.
    """
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(function, case) for case in cases}


def capture_shuffle_row_counts(spark):
    """Return a context manager whose list is populated on exit with each stage's shuffle write record count."""
    return stage_figures(spark, lambda stage: stage.shuffleWriteRecords())


@contextmanager
def stage_figures(spark, figure):
    """Yield a list that is populated on exit with the metric ``figure(stage)`` for each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = []

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    metrics += [
        figure(stage)
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages()
        )
    ]
