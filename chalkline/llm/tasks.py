"""Run NumPy code over texts and groups inside Spark tasks, in batches of a few megabytes.

Spark's default 64 MB Arrow batch is copied several times off-heap, in both the JVM and Python. The limit is
therefore lowered to 8 MB unless the session explicitly sets ``spark.sql.execution.arrow.maxBytesPerBatch``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.llm.arrays import TextBuffer, find_run_offsets
from chalkline.workers import prepare_workers

SLICE_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_text_slices(strings: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices of about ``slice_bytes`` bytes. Individual texts are never split."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(
                TextBuffer.of(strings).offsets[:-1] // slice_bytes
            ).tolist()
        )
    )


def add_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    added_schema: str,
    *,
    text: str = "text",
    also: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_schema``, computed by ``func(texts, *also)`` with one value per text.

    Only the ``text`` and ``also`` columns are sent to Python, and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(added_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                strings, *extra_columns = batch[row_slice].flatten()
                yield _to_record_batch(
                    func(TextBuffer.of(strings), *extra_columns), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on an added column does not make the optimizer run it twice.
    computed = arrow_udf(process_texts, schema).asNondeterministic()(
        struct(to_valid_utf8(text), *also)
    )
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, computed)
        .withColumns({field: col(temp_col)[field] for field in schema.names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may yield any number of output batches matching ``output_schema``."""
    return _map_in_arrow(df, iter, func, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[Columns]],
    output_schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func(batch, offsets)`` receives complete, sorted groups and their offsets.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the group size.
    """

    def align_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = _group_offsets(combined, keys)[-2]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
        yield from pending

    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_in_arrow(
        grouped,
        align_to_groups,
        lambda batch: func(batch, _group_offsets(batch, keys)),
        output_schema,
    )


def iter_group_slices(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split a batch of complete groups at group boundaries into slices with about 1 MB of ``text`` each."""
    byte_offsets = TextBuffer.of(batch["text"]).offsets[offsets[:-1]]
    for start, end in pairwise(find_run_offsets(byte_offsets // SLICE_BYTES)):
        yield batch[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: Callable, output_schema: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batch)
            )

    return df.mapInArrow(process_batches, output_schema)


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return find_run_offsets(
        *(pc.dictionary_encode(batch[key], "encode").indices.to_numpy() for key in keys)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
