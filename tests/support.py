"""Shared test helpers for running reference SQL and comparing tables regardless of row order."""

import os
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it needs no Python workers."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write each table as a Parquet file in ``directory`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def run_sql(query: str, input_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``input_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        connection.execute("SET memory_limit = '3GB'")
        connection.execute("SET temp_directory = ''")
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def sql_rows(query: str, input_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(query, input_dir).to_pylist()]


def group_by_first_column(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group rows by their first column, keeping the remaining columns as values."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return dict(groups)


def solve_ridge(
    vectors: Iterable, ratings: Iterable[float], reg_param: float = 0.05
) -> np.ndarray:
    """Solve a ridge regression of ratings on vectors, scaling the penalty by the number of ratings."""
    features = np.array(list(vectors), dtype=float)
    penalty = reg_param * len(features) * np.eye(features.shape[1])
    return np.linalg.solve(
        features.T @ features + penalty, features.T @ np.array(list(ratings))
    )


def assert_ranked(ranked_df: DataFrame, group_col: str, item_col: str) -> None:
    """Assert that each group has unique items ranked from 1 by descending score (six decimals), then by id."""
    for rows in group_by_first_column(
        ranked_df.select(group_col, "rank", item_col, "score").collect()
    ).values():
        ordered = sorted(rows, key=lambda row: (-round(row[2], 6), row[1]))
        assert [rank for rank, _, _ in ordered] == list(
            range(1, len({row[1] for row in rows}) + 1)
        )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its scans. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
