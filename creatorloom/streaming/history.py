"""Audit history of delivery outcomes for each micro-batch of a stream.

Counts are collected as observed metrics during the write and stored in the batch's own commit.
They need no extra pass over the payloads, and replaying a batch does not add a duplicate row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction

# Reasons a stream may reject a delivery, in evaluation order.
REJECT_REASONS = (
    "unanswered",
    "unusable",
    "repeated",
    "waiting",
    "off_roster",
    "quarantined",
)

# Deliveries remaining after each check, keyed by reject reason. Reasons may be omitted.
FunnelCounts = Mapping[str, int]


def batch_history_table(area: str) -> Table:
    """Define the per-batch history. ``rows_written`` counts table rows; others count deliveries."""
    metrics = (
        "rows_read",
        "rows_loaded",
        "rows_refused",
        *REJECT_REASONS,
        "rows_written",
    )
    schema = "query_id string, batch_id bigint, committed_at timestamp, " + ", ".join(
        f"{name} bigint" for name in metrics
    )
    return Table(area, "batch_history", schema, key=("query_id", "batch_id"))


def record_batch(
    transaction: Transaction, batch_key: dict, rows_read: int, funnel: FunnelCounts
) -> None:
    """Wait for the batch's other writes, then upsert its metrics into the history table."""
    transaction.wait()
    row, remaining = (
        batch_key | {"rows_written": sum(transaction.rows_written.values())},
        rows_read,
    )
    for reason in REJECT_REASONS:
        row[reason] = remaining - funnel.get(reason, remaining)
        remaining -= row[reason]
    row |= {
        "rows_read": rows_read,
        "rows_loaded": remaining,
        "rows_refused": rows_read - remaining,
    }
    columns = {name: F.lit(value) for name, value in row.items()}
    columns["committed_at"] = F.current_timestamp()
    single_row_df = transaction.spark.range(0, 1, 1, 1)
    transaction.upsert(
        batch_history_table(transaction.area), single_row_df.withColumns(columns)
    )


def count_by_outcome(history_df: DataFrame) -> DataFrame:
    """Sum ``deliveries`` across batches by ``outcome``: 'loaded' or a reject reason."""
    counts_df = history_df.selectExpr("rows_loaded AS loaded", *REJECT_REASONS)
    return (
        counts_df.unpivot([], counts_df.columns, "outcome", "deliveries")
        .filter("deliveries > 0")
        .groupBy("outcome")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
