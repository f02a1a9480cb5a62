"""General helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def first_where(values: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null."""
    return F.get(F.filter(values, predicate), 0)


def apply_sql(sql_lambda: str, argument: ColumnOrName) -> Column:
    """Apply a SQL lambda such as ``x -> x * x``; ``argument`` is evaluated only once."""
    return F.get(F.call_function("transform", F.array(argument), F.expr(sql_lambda)), 0)


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. It cannot do that with the output of a generator.
    """
    return F.explode(F.array(value))
