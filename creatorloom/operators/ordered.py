"""Order-dependent calculations over groups of any size.

A window partitioned by account puts all rows of an account into one task. Here the rows are
range-partitioned by key *and* sort order instead, which splits a skewed group into evenly sized
slices of consecutive rows. Windows run within each slice, and the state that a slice needs from
the rest of its group (the preceding row, a sum) is carried over in a small broadcast table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import top_per_key, union_all
from creatorloom.operators.staging import staged

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, which must have no ties.

    Each ``with_`` method adds a column; ``rows`` returns the resulting DataFrame.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        # Range boundaries are sampled, so stage the result to give all readers the same slices.
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls(
            staged(partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def staged(self) -> "OrderedGroups":
        """Materialize the columns added so far, so that later steps don't recompute them."""
        return replace(self, sliced=staged(self.sliced))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def with_previous(
        self, output_col: str, value_col: ColumnOrName
    ) -> "OrderedGroups":
        """Add the last non-null ``value_col`` among the group's preceding rows."""
        sort_key = F.when(F.isnotnull(value_col), F.struct(*self.order))
        last_values_df = self.sliced.groupBy(*self._part).agg(
            F.max_by(value_col, sort_key).alias("_end")
        )
        carry_expr = F.last("_end", ignorenulls=True).over(
            _preceding_frame(self._across_slices)
        )
        carry_df = last_values_df.select(*self._part, carry_expr.alias("_carry"))
        local_previous = F.last(value_col, ignorenulls=True).over(
            _preceding_frame(self._inside_slice)
        )
        return self._extended(
            carry_df, {output_col: F.coalesce(local_previous, "_carry")}
        )

    def with_history(
        self, output_col: str, value_col: str, length: int
    ) -> "OrderedGroups":
        """Add an array of the non-null values in up to ``length`` preceding rows, newest first."""
        descending_order = [F.desc(column) for column in self.order]
        last_rows_df = top_per_key(
            self.sliced, self._part, descending_order, length, "_age"
        )
        last_values = F.sort_array(
            F.collect_list(F.struct("_age", value_col)), asc=False
        )[value_col]
        last_values_df = last_rows_df.groupBy(*self._part).agg(
            last_values.alias("_end")
        )
        carry_expr = F.flatten(
            F.collect_list("_end").over(_preceding_frame(self._across_slices, length))
        )
        carry_df = last_values_df.select(
            *self._part, carry_expr.alias("_carry")
        ).filter("size(_carry) > 0")
        local_history = F.collect_list(value_col).over(
            _preceding_frame(self._inside_slice, length)
        )
        history = F.reverse(
            F.coalesce(F.concat("_carry", local_history), local_history)
        )
        return self._extended(carry_df, {output_col: F.slice(history, 1, length)})

    def with_running_sum(
        self, output_col: str, value_col: ColumnOrName, total: str | None = None
    ) -> "OrderedGroups":
        """Add the inclusive running sum of ``value_col``, and optionally the group's ``total``."""
        slice_sums_df = self.sliced.groupBy(*self._part).agg(
            F.sum(value_col).alias("_sum")
        )
        preceding_sum = F.sum("_sum").over(_preceding_frame(self._across_slices))
        group_total = F.sum("_sum").over(_unbounded_frame(self._across_slices))
        spans_slices = F.count("*").over(_unbounded_frame(self._across_slices)) > 1
        carry_expr = F.when(
            spans_slices,
            F.struct(preceding_sum.alias("before"), group_total.alias("overall")),
        )
        local_sum = F.sum(value_col).over(
            self._inside_slice.rowsBetween(Window.unboundedPreceding, 0)
        )
        columns = {output_col: local_sum + F.zeroifnull("_carry.before")}
        if total:
            local_total = F.sum(value_col).over(_unbounded_frame(self._inside_slice))
            columns[total] = F.coalesce("_carry.overall", local_total)
        return self._extended(
            slice_sums_df.select(*self._part, carry_expr.alias("_carry")), columns
        )

    @property
    def _part(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN]

    @property
    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._part).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        """Window over a group's slice summaries, of which there is at most one per partition."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _extended(self, carry_df: DataFrame, columns: dict) -> "OrderedGroups":
        # Only groups that cross a slice boundary carry state, and a slice has two boundaries,
        # so the broadcast holds at most two rows per partition regardless of the data.
        broadcast_carry_df = F.broadcast(carry_df.filter("_carry IS NOT NULL"))
        joined_df = self.sliced.join(broadcast_carry_df, self._part, "left")
        return replace(self, sliced=joined_df.withColumns(columns).drop("_carry"))


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    maximum: str | None = None,
) -> DataFrame:
    """Compute each group's median of ``value_col``, and its maximum if ``maximum`` names a column.

    Nulls are ignored. The median of an even number of values is the mean of the middle two. Spark's
    built-in ``median`` would collect a group's distinct values in the memory of one task.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, keys, [value_col])
        .with_running_sum("_upto", "_n", "_all")
        .rows
    )
    is_middle = "2 * _upto >= _all AND 2 * (_upto - _n) <= _all"
    agg_exprs = [F.expr(f"avg({value_col}) FILTER (WHERE {is_middle}) AS {output_col}")]
    if maximum:
        agg_exprs.append(F.max(value_col).alias(maximum))
    return cumulative_df.groupBy(*keys).agg(*agg_exprs)


def clamp_near_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Clamp each group's values to roughly its middle 1%, preserving the median.

    For a few huge groups this leaves ``compute_exact_medians`` 1% of the distinct values to sort.
    The bounds are approximate, with a rank error smaller than their distance from the median.
    """
    bounds = F.percentile_approx(value_col, [0.495, 0.505], 1_000)
    bounds_df = df.groupBy(*keys).agg(
        F.when(F.count(value_col) >= 1_000, bounds).alias("_bounds")
    )
    clamped_value = F.expr(f"least(greatest({value_col}, _bounds[0]), _bounds[1])")
    joined_df = skew_safe_join(
        df.filter(f"{value_col} IS NOT NULL"), staged(bounds_df), keys
    )
    return joined_df.withColumn(value_col, clamped_value).drop("_bounds")


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a greater ``value_col``, which must not be null."""
    df = staged(df)
    counts_df = (
        df.groupBy(value_col)
        .agg(F.count("*").alias("_n"))
        .withColumn("_group", F.lit(0))
    )
    groups = OrderedGroups.of(counts_df, ["_group"], [value_col]).with_running_sum(
        "_upto", "_n", "_all"
    )
    ranks_df = groups.rows.selectExpr(value_col, f"_all - _upto + 1 AS {output_col}")
    return skew_safe_join(df, ranks_df, [value_col]).select(*df.columns, output_col)


def as_of_join(
    events_df: DataFrame,
    observations_df: DataFrame,
    join_key: str,
    event_time_col: str,
    observation_order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add an ``observation`` struct: the key's latest observation at or before each event, or null.

    With ``forward``, use the earliest one at or after the event. ``observation_order`` names the
    observation's timestamp column and a numeric tiebreaker. Both inputs are merged into one
    timeline, so the cost is linear even if one key has very many events and observations.
    """
    observation_time_col, tiebreaker_col = observation_order
    direction = -1 if forward else 1
    timeline_df = union_all(
        [
            observations_df.select(
                join_key,
                (F.unix_micros(observation_time_col) * direction).alias("_time"),
                F.lit(False).alias("_is_event"),
                (F.col(tiebreaker_col) * direction).alias("_tie"),
                F.struct(*observations_df.columns).alias("_observation"),
            ),
            events_df.select(
                "*",
                (F.unix_micros(event_time_col) * direction).alias("_time"),
                F.lit(True).alias("_is_event"),
                F.xxhash64(*events_df.columns).alias("_tie"),
            ),
        ]
    )
    groups = OrderedGroups.of(timeline_df, [join_key], ["_time", "_is_event", "_tie"])
    matched_df = groups.with_previous("observation", "_observation").rows
    return matched_df.filter("_is_event").select(*events_df.columns, "observation")


def _preceding_frame(window: WindowSpec, num_rows: int | None = None) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding if num_rows is None else -num_rows, -1
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
