"""Apply vectorized kernels to a column in chunks of bounded size, regardless of Spark's batch size."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from auditloom.llm.arrays import slice_by_size

CHUNK_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitized_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of at most `limit` bytes for string arrays, or `limit` elements for list arrays."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy(), limit)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], limit)
    )


def apply_kernel(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel as a scalar Arrow UDF of `return_type`. `make_kernel` is called once per partition."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for values in batches:
            for chunk_slice in chunk_slices(values, limit):
                yield kernel(values[chunk_slice])
        # The Python worker is reused, and Arrow's pool would otherwise retain memory that later stages need.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
