"""Helpers for order-insensitive table comparison and for running SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def count_rows_on_disk(directory: Path) -> int:
    """Count the rows in all Parquet files under ``directory``, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = {name: table[name] for name in non_float_columns}
    sort_keys |= {
        name: pc.cast(table[name], "float32")
        for name in table.column_names
        if name not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order, with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.fill_null(0),
                right.fill_null(0),
                rtol=1e-9,
                atol=1e-11,
                equal_nan=False,
                err_msg=field.name,
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(left, right, strict=True)) if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
