"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.binding import column_named
from tallymill.llm.arrays import lengths_to_offsets, row_sums
from tallymill.llm.texts import Texts
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take tens of times more memory than the input text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2_048

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_PENDING_BYTES = 24 << 20
_ROWS_AT_ONCE = 256
_PACKAGE = Path(__file__).parents[1]


def map_batches(
    rows: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    _prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused, and NumPy cannot use memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``map_batches`` with a function that streams a partition's rows as tuples."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        row_batches = (
            zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for batch in batches
        )
        results = transform(row for row_batch in row_batches for row in row_batch)
        while chunk := list(islice(results, _ROWS_AT_ONCE)):
            yield columns_of(chunk)

    return map_batches(rows, process_partition, schema)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from slices of a string, binary or array column.

    All rows are preserved. As in ``withColumns``, new columns replace existing ones of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = drop_columns(rows, *added_schema.names).columns
    # Use positional aliases to avoid name collisions and the need for quoting.
    aliases = [f"c{i}" for i in range(len(passthrough_cols))]
    input_df = rows.select(*map(column_named, passthrough_cols), source).toDF(
        *aliases, "source"
    )

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "source", slice_size):
            yield [*batch.columns[:-1], *compute_fn(batch["source"])]

    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    return map_batches(input_df, append_columns, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def with_text_metrics(
    docs: DataFrame,
    text: str,
    metrics_fn: Callable[[Texts], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``with_computed_columns`` to a text column, treating nulls as empty strings."""
    source = text_column(text)
    return with_computed_columns(
        docs, source, lambda values: metrics_fn(Texts.of(values)), schema, slice_size
    )


def text_column(name: str) -> Column:
    """Return the named column cast to string and aliased as ``text``."""
    return column_named(name).cast("string").alias("text")


def drop_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns, matching names case-insensitively."""
    excluded = {name.lower() for name in names}
    return rows.select(
        *(column_named(c) for c in rows.columns if c.lower() not in excluded)
    )


def slice_batches(batches: Batches, column: str, size: int = SLICE_BYTES) -> Batches:
    """Split batches so that ``column`` holds at most ``size`` bytes or elements, or a single row."""
    for batch in batches:
        cumulative_sizes = np.cumsum(_value_sizes(batch[column]), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            consumed = cumulative_sizes[start - 1] if start else 0
            rows_within_limit = (
                int(np.searchsorted(cumulative_sizes, consumed + size, side="right"))
                - start
            )
            num_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def rebatch_by_key(batches: Batches, key_col: str, min_rows: int = 1) -> Batches:
    """Rebatch rows, splitting where an integer key changes once ``min_rows`` rows are buffered."""
    pending, pending_rows, last_key = [], 0, None
    for batch in batches:
        keys, start = batch[key_col].to_numpy(), 0
        boundaries = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        while (
            idx := np.searchsorted(boundaries, start + min_rows - pending_rows)
        ) < len(boundaries):
            yield pa.concat_batches(
                [*pending, batch.slice(start, boundaries[idx] - start)]
            )
            pending = []
            pending_rows = 0
            start = boundaries[idx]
        pending.append(batch.slice(start))
        pending_rows = pending_rows + len(keys) - start
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def columns_of(rows: Sequence[tuple]) -> Columns:
    """Transpose a non-empty sequence of rows into columns."""
    return list(map(list, zip(*rows, strict=True)))


def combine_counts(column_batches: Iterable[Columns]) -> Iterator[Columns]:
    """Sum the last column grouped by the other columns, as a memory-bounded map-side combine.

    A key may still be emitted more than once, so Spark must perform the final aggregation.
    """
    pending: list[pa.Table] = []

    def aggregate_pending() -> pa.Table:
        table = pa.concat_tables(pending)
        *key_cols, count_col = table.column_names
        aggregated = table.group_by(key_cols, use_threads=False).aggregate(
            [(count_col, "sum")]
        )
        return aggregated.select([*key_cols, f"{count_col}_sum"]).rename_columns(
            table.column_names
        )

    for columns in column_batches:
        pending.append(pa.table({f"c{i}": column for i, column in enumerate(columns)}))
        if sum(table.nbytes for table in pending) > _PENDING_BYTES:
            pending[:] = [aggregate_pending()]
            if pending[0].nbytes > _PENDING_BYTES // 2:
                yield from (batch.columns for batch in pending.pop().to_batches())
    if pending:
        yield from (batch.columns for batch in aggregate_pending().to_batches())


def _value_sizes(values: pa.Array) -> np.ndarray:
    """Return each value's size: bytes for texts and lists of texts, element count for other lists."""
    if not pa.types.is_nested(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    if values.type.value_type in (pa.string(), pa.large_string()):
        return row_sums(_value_sizes(values.flatten()), lengths_to_offsets(lengths))
    return lengths


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.Array):
        return column if column.type == kind else column.cast(kind)
    return pa.array(column, kind)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the size of the Arrow batches they receive."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    archive_name = f"{_PACKAGE.name}-modules.zip"
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that Spark already shipped.
    if not _PACKAGE.is_dir() or any(
        path.endswith(archive_name) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = Workspace(spark, "modules").path(archive_name)
    filesystem.write_small_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
