"""An exact similarity join on names, implemented as an equi-join on substring hashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.functions.expressions import let_sql
from creatorloom.operators.joins import skew_safe_join

MATCH_KINDS = ("exact", "partial", "one_edit")

# Maximum prefix length for substring search, and maximum number of blocks a name is split into.
_PARTS = 32


def fuzzy_join_names(
    queries_df: DataFrame, query_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Join distinct rows where ``name_col`` equals, contains or is one edit from ``query_col``.

    ``match_kind`` is the first of ``MATCH_KINDS`` that applies. Both sides are exploded into
    blocking keys such that every matching pair shares one: hashes of the query's prefix, and of the
    text around each block that could contain the edit. Only hashes are joined, and the few candidate
    pairs are then verified, so the cost per name is linear in its length.
    """
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # This set stays tiny: n distinct lengths require at least n^2 / 2 characters of input.
    query_lengths = queries_df.agg(F.collect_set(F.length(query_col))).scalar()

    def explode_blocking_keys(
        df: DataFrame, text_col: str, hash_col: str, keys_sql: str
    ) -> DataFrame:
        # Each row explodes into many keys, which adaptive execution cannot predict from its size.
        partitioned_df = (
            df.select(text_col)
            .filter(F.length(text_col) > 0)
            .repartition(num_partitions, text_col)
        )
        prepared_df = partitioned_df.distinct().withColumns(
            {
                hash_col: F.xxhash64(text_col),
                "chars": F.split(text_col, ""),
                "lengths": query_lengths,
            }
        )
        return prepared_df.selectExpr(
            hash_col, f"explode_outer(array_distinct({keys_sql})) AS _key"
        )

    prefix_key_sql = f"array(xxhash64(slice(chars, 1, {_PARTS})))"
    query_keys_df = explode_blocking_keys(
        queries_df,
        query_col,
        "_needle",
        f"concat({prefix_key_sql}, {_edit_keys_sql('size(chars)')})",
    )
    similar_lengths_sql = "filter(lengths, n -> n > 0 AND abs(n - size(chars)) <= 1)"
    name_edit_keys_sql = (
        f"flatten(transform({similar_lengths_sql}, n -> {_edit_keys_sql('n')}))"
    )
    name_keys_df = explode_blocking_keys(
        names_df,
        name_col,
        "_name",
        f"concat({_substring_keys_sql()}, {name_edit_keys_sql})",
    )
    # Spark's size estimate also ignores the explode, so hint a merge join to prevent a broadcast.
    candidates_df = (
        skew_safe_join(name_keys_df, query_keys_df.hint("merge"), ["_key"])
        .drop("_key")
        .distinct()
    )

    pairs_df = skew_safe_join(
        candidates_df,
        queries_df.withColumn("_needle", F.xxhash64(query_col)),
        ["_needle"],
    )
    pairs_df = skew_safe_join(
        pairs_df, names_df.withColumn("_name", F.xxhash64(name_col)), ["_name"]
    )
    exact, partial, one_edit = MATCH_KINDS
    match_kind_sql = f"""CASE
        WHEN {name_col} = {query_col} THEN '{exact}'
        WHEN contains({name_col}, {query_col}) THEN '{partial}'
        WHEN {_is_one_edit_apart_sql(name_col, query_col)} THEN '{one_edit}'
    END AS match_kind"""
    classified_df = pairs_df.selectExpr(
        *queries_df.columns, *names_df.columns, match_kind_sql
    )
    return classified_df.filter("match_kind IS NOT NULL")


def _edit_keys_sql(length: str) -> str:
    """Build SQL that hashes the ``chars`` around each block of a query of the given ``length``."""
    num_blocks = f"least({length}, {_PARTS})"
    prefix_length = f"int(block * {length} div {num_blocks})"
    suffix_length = f"int({length} - (block + 1) * {length} div {num_blocks})"
    prefix_and_suffix = f"slice(chars, 1, {prefix_length}), slice(chars, size(chars) - {suffix_length} + 1, {suffix_length})"
    return f"transform(sequence(0L, {num_blocks} - 1), block -> xxhash64({length}, block, {prefix_and_suffix}))"


def _substring_keys_sql() -> str:
    """Build SQL that hashes every substring of ``chars`` with the length of some query prefix."""
    prefix_lengths = f"array_distinct(transform(lengths, n -> least(n, {_PARTS})))"
    hashes = (
        "transform(sequence(1, size(chars) - w + 1), i -> xxhash64(slice(chars, i, w)))"
    )
    return f"flatten(transform(filter({prefix_lengths}, w -> w <= size(chars)), w -> {hashes}))"


def _is_one_edit_apart_sql(left: str, right: str) -> str:
    """Build SQL that tests whether two unequal strings match after their first difference."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (a, b) -> a <=> b)"
    suffixes_match = " OR ".join(
        f"substr({left}, place + {left_offset}) = substr({right}, place + {right_offset})"
        for left_offset, right_offset in ((1, 1), (1, 0), (0, 1))
    )
    return let_sql(
        "place", f"int(array_position({char_matches}, false))", suffixes_match
    )
