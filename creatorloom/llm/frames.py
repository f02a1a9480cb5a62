"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from creatorloom.llm.arrays import iter_text_chunks

TextFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def valid_text(column: str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, sorting only about that many."""
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.where(uniform(key) < fraction).orderBy(uniform(key), key).limit(limit)


def make_batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar function in a UDF that Spark calls once per Arrow batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply_to_batch, spark_type)


def with_text_results(
    df: DataFrame, text: Column, schema: str, func: TextFunction, chunk_bytes: int
) -> DataFrame:
    """Apply ``func`` to ``text`` and add the columns of ``schema``, replacing any of the same name.

    ``func`` receives a task's texts in chunks of about ``chunk_bytes`` and yields one array or list
    per column for each chunk. Only ``text`` leaves the JVM, and nothing is shuffled. To pass extra
    inputs, use a struct with the text as its first field.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(iter_text_chunks(batches, chunk_bytes)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused, so Arrow would otherwise retain this task's peak memory in later tasks.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    text_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_column = unique_column_name(df, "_result")
    output_columns = {name: F.col(result_column)[name] for name in result_type.names}
    return (
        df.withColumn(result_column, text_udf(text))
        .withColumns(output_columns)
        .drop(result_column)
    )
