"""Validate rows against table constraints so that an invalid row doesn't fail its batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged
from creatorloom.sources.buckets import Keys
from creatorloom.sources.tables import Table

_MAX_BROADCAST_KEYS = 100_000
_LINEAGE_COLUMNS = ("seq", "pos")
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def check_constraints(
    df: DataFrame,
    table: Table,
    parents: DataFrame | None = None,
    also: Sequence[Table] = (),
    stored_parents: Callable[[Keys], DataFrame] | None = None,
) -> DataFrame:
    """Add a ``rule`` column with the first constraint each row violates, or null if it is valid.

    Checks run in order: ``null_key``, ``too_long``, ``bad_count``, ``out_of_range`` (overflows a
    32-bit column) and, if parent keys are given, ``no_parent``. Only foreign keys missing from
    ``parents`` are looked up through ``stored_parents``. For rows with columns from several tables,
    ``also`` lists additional tables whose constraints apply.
    """
    tables = [table, *also]
    violations = {
        "null_key": [f"{name} IS NULL" for tbl in tables for name in tbl.required],
        "too_long": [
            f"length({name}) > {limit}"
            for tbl in tables
            for name, limit in tbl.max_length.items()
        ],
        "bad_count": [f"{name} IS NULL" for tbl in tables for name in tbl.counts],
        "out_of_range": [
            f"{name} < {-(2**31)} OR {name} >= {2**31}"
            for tbl in tables
            for name, dtype in tbl.columns.items()
            if dtype == "int"
        ],
    }
    checked_df = df
    if parents is not None:
        checked_df = _with_orphan_flag(df, table, parents, stored_parents)
        violations["no_parent"] = ["_is_orphan"]
    when_clauses = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{rule}'"
        for rule, checks in violations.items()
        if checks
    )
    return checked_df.selectExpr(*df.columns, f"CASE {when_clauses} END AS rule")


def build_quarantine_records(
    checked_df: DataFrame, table: Table, *keep_cols: str
) -> DataFrame:
    """Build quarantine records for rows that violate a rule, passing ``keep_cols`` through.

    Rows without a ``pos`` represent a whole fetch and get 0; rows without a ``seq`` get null.
    """
    columns = checked_df.columns
    payload = F.struct(
        *(c for c in columns if c not in (*_LINEAGE_COLUMNS, "rule", *keep_cols))
    )
    return checked_df.filter("rule IS NOT NULL").select(
        F.lit(table.written_by).alias("target"),
        F.expr("seq" if "seq" in columns else "bigint(NULL)").alias("seq"),
        F.expr("pos" if "pos" in columns else "0").alias("pos"),
        "rule",
        F.col(table.key[0]).alias("row_key"),
        F.to_json(payload, _JSON_OPTIONS).alias("row_json"),
        *keep_cols,
    )


def restore_orphans(
    quarantine_df: DataFrame, table: Table, schema: StructType
) -> DataFrame:
    """Return the table's ``no_parent`` quarantine records, each deserialised into ``row``."""
    orphans_df = quarantine_df.filter(
        f"target = '{table.written_by}' AND rule = 'no_parent'"
    )
    row = F.from_json("row_json", schema)
    for name in _LINEAGE_COLUMNS:
        row = row.withField(name, F.col(name))
    return orphans_df.withColumn("row", row)


def _with_orphan_flag(
    df: DataFrame,
    table: Table,
    parents: DataFrame,
    lookup: Callable[[Keys], DataFrame] | None,
) -> DataFrame:
    """Add ``_is_orphan``. Missing keys are usually few enough to broadcast, avoiding a shuffle."""
    fk_col, parent = table.parent

    def anti_join(keys_df: DataFrame, ref_df: DataFrame) -> DataFrame:
        return keys_df.join(
            ref_df.selectExpr(f"{parent.key[0]} AS {fk_col}"), fk_col, "left_anti"
        )

    unmatched = Keys(anti_join(df.select(fk_col).distinct(), parents))
    orphan_keys_df = (
        anti_join(unmatched.rows, lookup(unmatched)) if lookup else unmatched.rows
    )
    flagged_df = orphan_keys_df.selectExpr("*", "true AS _is_orphan")
    if unmatched.count <= _MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(flagged_df), fk_col, "left")
    return staged(skew_safe_join(df, flagged_df, [fk_col], "left"))
