"""Helpers for comparing Spark results with expected tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.plain_sql import load_plain_sql
from trendlake.sources.schemas import INPUTS


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement over the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    return run_sql(data_dir, load_plain_sql(name))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine significant digits."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, which should be\n{expected.take(mismatches[:1]).to_pylist()}"
        )
