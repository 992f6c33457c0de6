"""Helpers for collecting Spark results and comparing them with DuckDB reference results."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.queries.statements import expand_subqueries, read_statements
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tests.builders import make_df

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the `value` column for each of `values`, preserving order."""
    df = make_df(spark, [(value,) for value in values], {"value": data_type})
    return [result for (result,) in df.select(expression).collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement and return its rows. Stored statements can be referenced as `@name`."""
    return _rows(
        run_sql(expand_subqueries(statement, read_statements()), data_dir), ordered=True
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan. After `collect`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match the DuckDB result, with a small tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _rows(actual, ordered)
    expected_rows = _rows(expected, ordered)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}, in {data_dir}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {data_dir}"


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    statement: str,
    data_dirs: Sequence[str],
    *,
    ordered: bool = False,
) -> None:
    """Assert that a query matches its DuckDB statement on each input directory.

    Comparisons run concurrently because each one leaves most cores idle.
    The plan must also be free of cross joins and row-at-a-time Python UDFs.
    """

    def compare(data_dir: str) -> DataFrame:
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, statement, data_dir, ordered=ordered)
        return result_df

    with ThreadPoolExecutor() as pool:
        first_df, *_ = pool.map(compare, data_dirs)
    plan = get_physical_plan(first_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return list(rows) if ordered else collect_sorted_rows(rows)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs
