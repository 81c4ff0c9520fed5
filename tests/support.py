"""Test data builders and helpers for comparing job results with their reference SQL queries."""

import contextlib
import io
import os
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segue.jobs.definitions import SqlDefinitions
from segue.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def entry(
    track: str | None, album: str | None = None, artist: str | None = None
) -> dict:
    return {"track_uri": track, "album_uri": album, "artist_uri": artist}


def playlist(
    pid: int, tracks: str | Iterable | None, name: str | None = None, **fields
) -> dict:
    """Build a playlist row. ``tracks`` is a string like ``"a b c"`` or a list of track URIs, entries and nulls."""
    if tracks is not None:
        elements = tracks.split() if isinstance(tracks, str) else tracks
        tracks = [
            entry(element) if isinstance(element, str) else element
            for element in elements
        ]
    return {"pid": pid, "name": name, "tracks": tracks, **fields}


def make_arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_data_dir(directory: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write one Parquet file per table and return the directory. Unspecified tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Iterable[tuple[str, str | None]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, body in files:
        (directory / name).write_bytes((body or "").encode())
    return str(directory)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_track_uris(record: Mapping) -> list[str]:
    return [
        e["track_uri"]
        for e in record["tracks"] or []
        if e and e["track_uri"] is not None
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def open_database(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in overrides:
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    for name, table in overrides.items():
        conn.register(name, table)
    return conn


def run_reference_query(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named reference query in DuckDB over ``data_dir``, with optional table overrides."""
    with open_database(data_dir, **overrides) as conn:
        return conn.sql(SqlDefinitions().statement(name)).to_arrow_table()


def latest_delivered_tables(data_dir: str) -> dict[str, pa.Table]:
    """Return the latest delivered corpus and query playlists as overrides for :func:`run_reference_query`."""
    latest = run_reference_query("delivered_playlists", data_dir).filter(
        pc.field("is_last") & pc.field("pid").is_valid()
    )
    roles = {"playlists": "corpus", "query_playlists": "query"}
    return {
        table: latest.filter(pc.field("role") == role).drop_columns("role")
        for table, role in roles.items()
    }


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = (
            actual[field.name].cast(field.type),
            expected[field.name],
        )
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            diff_idx = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(diff_idx, 1).to_pylist()} != {expected.slice(diff_idx, 1).to_pylist()}"
            )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffled_rows(df: DataFrame) -> list[float]:
    """Return the row count of each shuffle in the :func:`final_plan`, to three significant digits."""
    executed_plan = final_plan(df).partition("== Initial Plan ==")[0]
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", executed_plan)
    ]


def shuffled_bytes(df: DataFrame) -> list[float]:
    """Return the uncompressed size in bytes of each shuffle in the :func:`final_plan`."""
    executed_plan = final_plan(df).partition("== Initial Plan ==")[0]
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([0-9.]+) ([BKMG])", executed_plan
    )
    return [float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes]
