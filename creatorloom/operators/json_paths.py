"""Path discovery in schemaless JSON bodies, using VARIANT values instead of Python UDFs.

Each body is flattened level by level with ``variant_explode``. One pass covers several levels in a
single pipeline, whose leaves are partially aggregated before any shuffle. The rare values nested
deeper are staged with their paths, and further passes process them until none remain.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.functions.expressions import apply_sql, evaluate_once, let_sql
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged_with

LEVELS_PER_PASS = 8

_END_SENTINEL = "end of body"
# Matches JSON strings, including the colon after a key, and the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|"'


def extract_leaf_paths(
    df: DataFrame, body_col: str, aggregations: Mapping[str, str]
) -> DataFrame:
    """Return one row per JSON ``path`` that holds a scalar value, such as 'items[].snippet.title'.

    ``aggregations`` maps columns to aggregate functions, which must be insensitive to duplicate
    rows, like ``min`` and ``bit_or``. Rows are grouped by all other columns. A body is included only
    if it is exactly one complete JSON object, in which case it also yields the null path.
    """
    group_keys = [
        name for name in df.columns if name != body_col and name not in aggregations
    ]
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in aggregations.items()
    ]
    roots_sql = "inline(array(struct('' AS path, _root.node), struct(NULL AS path, NULL AS node)))"
    nodes_df = (
        df.withColumn("_root", evaluate_once(_parse_root(body_col)))
        .filter("_root.node IS NOT NULL")
        .selectExpr(*group_keys, *aggregations, "_root.is_numbered", roots_sql)
    )
    leaf_dfs = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes_df = _explode_children(nodes_df)
        grouped = nodes_df.groupBy(
            *group_keys, "is_numbered", "path", F.to_json("node").alias("node")
        )
        paths_df, metrics = staged_with(
            grouped.agg(*agg_exprs), unfinished=F.count("node")
        )
        leaf_dfs.append(paths_df.filter("node IS NULL"))
        if not metrics["unfinished"]:
            return (
                union_all(leaf_dfs)
                .groupBy(*group_keys, F.expr("substr(path, 2) AS path"))
                .agg(*agg_exprs)
            )
        nodes_df = paths_df.filter("node IS NOT NULL").withColumn(
            "node", F.parse_json("node")
        )


def _parse_root(body_col: str) -> Column:
    """Parse the body into the variant ``node``, which is null unless it is one complete JSON object.

    The body is wrapped in an array so that trailing content is rejected. Variants can't hold
    duplicate keys, so a failed parse is retried with each key prefixed by a number (``is_numbered``).
    """
    numbered_json_sql = f"""array_join(transform(
        regexp_extract_all(envelope, r'{_TOKEN_PATTERN}', 0),
        (token, place) -> IF(token LIKE '"%:', concat('"', place, ':', substr(token, 2)), token)
    ), '')"""
    unwrap_sql = f"""IF(
        try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}', variant_get(parsed, '$[0]'), NULL
    )"""
    node_sql = let_sql(
        "parsed", f"coalesce(plain, try_parse_json({numbered_json_sql}))", unwrap_sql
    )
    root_sql = f"struct({node_sql} AS node, plain IS NULL AS is_numbered)"
    is_object = F.col(body_col).rlike(r"^\s*+\{")
    envelope = F.when(
        is_object, F.concat(F.lit("["), body_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return apply_sql(
        f"envelope -> {let_sql('plain', 'try_parse_json(envelope)', root_sql)}",
        envelope,
    )


def _explode_children(nodes_df: DataFrame) -> DataFrame:
    """Explode one level. Scalars keep their path with a null ``node``; empty values are dropped."""
    children_df = nodes_df.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    is_empty = "schema_of_variant(node) IN ('VOID', 'OBJECT<>', 'ARRAY<VOID>')"
    key_sql = "IF(is_numbered, substr(key, instr(key, ':') + 1), key)"
    path_sql = (
        f"IF(pos IS NULL, path, concat(path, coalesce('.' || {key_sql}, '[]'))) AS path"
    )
    passthrough_cols = [
        name for name in nodes_df.columns if name not in ("path", "node")
    ]
    return (
        nodes_df.lateralJoin(children_df)
        .filter(f"IF(pos IS NULL AND node IS NOT NULL, NOT {is_empty}, true)")
        .selectExpr(*passthrough_cols, path_sql, "value AS node")
    )
