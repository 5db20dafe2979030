"""Helpers for comparing Spark results with reference SQL results."""

import math
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pricelens.plans.reference_sql import load_reference_sql
from pricelens.sources.schemas import SCHEMAS

REFERENCE_QUERIES = load_reference_sql()


@cache
def _connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_query(name: str, folder: Path | str) -> pa.Table:
    """Run the reference query `name` in DuckDB against the tables in `folder`."""
    return _connect_duckdb(Path(folder)).sql(REFERENCE_QUERIES[name]).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[dict]:
    return sorted(
        table.to_pylist(),
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> int:
    """Assert that schemas and rows match, ignoring row order, and return the row count."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    got, wanted = (
        from_arrow_schema(table.schema, True).simpleString()
        for table in (actual, expected)
    )
    assert got == wanted, f"\ngot    {got}\nwanted {wanted}"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"\ngot    {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    return len(actual)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to strings so tests can compare them with literals."""
    collected = (df.select(*columns) if columns else df).collect()
    tuples = (
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in collected
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
