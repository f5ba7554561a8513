"""Helpers to compare column names, types and values between Spark and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the result matches DuckDB's: doubles within a tolerance far below a cent, all else exactly."""
    actual = result_df.toArrow()
    expected = run_in_duckdb(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _normalize_rows(actual, ordered), _normalize_rows(expected, ordered)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
