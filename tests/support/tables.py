"""Helpers for writing small input tables and comparing results as plain Python rows."""

import math
import os
import time
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creatorloom.plain_sql import load_sql
from creatorloom.sources import inputs
from creatorloom.sources.inputs import InputTable

INPUT_TABLES = [
    value for value in vars(inputs).values() if isinstance(value, InputTable)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, rows_by_table: dict[InputTable, list[dict]]) -> str:
    """Write one Parquet file per input table (empty if omitted) and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def land_file(
    data_dir: Path, table: InputTable, rows: list[dict], days_old: int = 0
) -> None:
    """Add one Parquet file to a table stored as a directory."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / ".arriving"
    pq.write_table(to_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (time.time() - days_old * 86_400,) * 2)
    temp_path.rename(table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet")


def read_rows(data_dir: str, table: InputTable) -> list[dict]:
    return _arrow_to_dicts(pq.read_table(table.path(data_dir)))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps as naive UTC."""
    return _arrow_to_dicts(df.toArrow())


def sql_rows(name: str, data_dir: str, roster: list[dict] | None = None) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows, optionally overriding the roster."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            if Path(table.path(data_dir)).exists():
                conn.register(table.name, pq.read_table(table.path(data_dir)))
        if roster is not None:
            conn.register(inputs.ROSTER.name, to_arrow_table(inputs.ROSTER, roster))
        result = conn.sql(load_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def evaluate(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> list:
    """Apply a column function to each of ``texts``."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn("text").alias("result")))
    ]


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().split("\n+- == Initial Plan ==")[0]


def sum_operator_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the matching operators in its final plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(operator) else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def pick(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring row order and float rounding but not column order."""
    for got, wanted in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        is_equal = list(got) == list(wanted) and all(
            map(_close, got.values(), wanted.values())
        )
        assert is_equal, f"got    {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _non_float_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted and type(got) is type(wanted)
