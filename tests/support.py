"""Helpers for comparing results and writing job input files."""

from __future__ import annotations

import io
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyweir.plans.definitions import load_sql_definition, expand_sql_references


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return conn


def assert_matches_definition(
    result_df: DataFrame, name: str, data_dir: str | Path
) -> int:
    """Assert that the schema and rows match SQL definition ``name``, and return the row count."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order. Only float columns use a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null())
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12
            )
        else:
            assert actual_col.equals(expected_col), f"column {field.name} differs"


def sql_to_pandas(data_dir: str | Path, query: str) -> pd.DataFrame:
    """Run a query in DuckDB, expanding each ``${name}`` to the library's SQL definition."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(expand_sql_references(query)).to_arrow_table().to_pandas()


def to_pandas_utc(result_df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with UTC timestamps, matching :func:`sql_to_pandas`."""
    return result_df.toArrow().to_pandas()


def write_input_file(input_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file with a later modification time than all previous files."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    staging_path = input_dir / f".{file_index}"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(input_dir / f"{file_index}.parquet")


def physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue()


def rows_of(frame: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])
