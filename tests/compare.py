"""Compare results against reference SQL queries, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    skip_checks = (pa.types.is_floating, pa.types.is_nested)
    keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in skip_checks)
    ]
    return table.sort_by([(key, "ascending") for key in keys]).combine_chunks()


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert pc.is_null(actual) == pc.is_null(expected), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(
            expected
        ), f"{name}: lengths"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual = actual.drop_null().to_numpy()
    expected = expected.drop_null().to_numpy()
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, 1e-10, 1e-13, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a relative tolerance of 1e-10 for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    tuples = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
