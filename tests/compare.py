"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def table(spark: SparkSession, schema_ddl: str, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sorted_rows(zip(*columns))


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
):
    """Assert that rows match in any order, counting duplicates. Floats match within `tolerance`."""
    actual = rows(actual) if isinstance(actual, DataFrame) else _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str):
    """Assert that `df` has the same column names, types and rows as a DuckDB query result."""
    with database(source_dir) as connection:
        columns = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(typ.lower(), typ.lower()))
            for name, typ, *_ in columns
        ]
        assert df.dtypes == dtypes
        assert_rows(df, connection.sql(sql).fetchall())


def database(source_dir: str):
    """Open an in-memory DuckDB connection with a view of each source table in the folder."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sorted_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)
