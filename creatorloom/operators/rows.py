"""Helpers to deduplicate, explode, conform and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order_by`` for each key, preserving its null values.

    This is an aggregation, so each task shuffles only one row per key, regardless of skew.
    """
    return _one_per_key(df, keys, order_by, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each key."""
    return _one_per_key(df, keys, order_by, "min_by")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000)
    before the shuffle, so each task shuffles at most ``limit`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def explode_entries(
    df: DataFrame, array_col: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per array element, with ``keep_cols``, a 1-based ``pos`` and ``entry``."""
    # For an inner explode Catalyst adds a filter on the array, which would evaluate it twice more.
    exploded_df = df.select(
        *keep_cols, F.posexplode_outer(array_col).alias("index", "entry")
    )
    return exploded_df.filter("index IS NOT NULL").selectExpr(
        *keep_cols, "index + 1 AS pos", "entry"
    )


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast ``columns`` (name to type) in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_cols else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.sql(
        f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) WHERE false"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    agg_expr = F.expr(
        f"{agg_function}(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _row"
    )
    deduplicated_df = df.groupBy(*keys).agg(agg_expr)
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
