"""Helpers for running vectorized Arrow and NumPy code on executors in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

import castlake
from castlake.llm.corpus import text_bytes
from castlake.operators.ranking import ordered_scan
from castlake.sources import files
from castlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    create_temp_folder,
)

SLICE_BYTES = 2**20
SEGMENT_BYTES = 8 * 2**20

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for multi-megabyte rows.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(SEGMENT_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(castlake.__file__).parent
    if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_temp_folder(spark, 'library')}/castlake-{uuid.uuid4().hex}.zip"
    fs, hadoop_path = files.resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    sc.addPyFile(files.to_absolute_uri(spark, path))
    _SHIPPED_CONTEXTS.add(sc)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def of_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Return a column that applies `func` to the UTF-8 bytes of `text`, in size-bounded slices of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _balanced_text_slices(texts, SLICE_BYTES)
            ]
        )

    ship_package(spark)
    return arrow_udf(apply, data_type)(text_bytes())


def map_segments(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Apply `func` to each segment: a run of consecutive rows holding about `segment_bytes` of binary `text`."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _balanced_text_slices(batch["text"], segment_bytes):
                yield func(batch[row_slice])
            pa.default_memory_pool().release_unused()

    return map_batches(df, apply, schema)


def cut(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def joined(cells: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """Concatenate binary cells, which must be non-null, into one NumPy array. This is the inverse of `cut`."""
    list_array = pa.ListArray.from_arrays([0, len(cells)], cells.cast(pa.binary()))
    return cell_to_numpy(pc.binary_join(list_array, b"")[0], dtype)


def to_wide_row(**fields: int | pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch that stores each Arrow array as a list and each NumPy array as raw bytes."""

    def to_cell(values: int | pa.Array | np.ndarray) -> pa.Array:
        if isinstance(values, int):
            return pa.array([values])
        if isinstance(values, np.ndarray):
            return pa.array([values.tobytes()], pa.binary())
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch({name: to_cell(values) for name, values in fields.items()})


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def cell_to_numpy(cell: pa.BinaryScalar, dtype: type = np.int32) -> np.ndarray:
    """Deserialize a NumPy array that `to_wide_row` stored in a binary cell."""
    return np.frombuffer(cell.as_buffer(), dtype)


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows in small row groups, so readers hold only a few rows in memory at a time."""
    return materialize(df, _WIDE_ROW_WRITE_OPTIONS)


def iter_query_blocks(
    queries: DataFrame, row_size: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the queries in blocks small enough to broadcast: at most `block_bytes` by `row_size`, plus one row."""
    sized_df = queries.select(
        "*",
        row_size.cast("long").alias("_size"),
        monotonically_increasing_id().alias("_row"),
    )
    materialized_df, metrics = materialize_with_metrics(sized_df, size=F.sum("_size"))
    total_bytes = metrics["size"] or 0
    if total_bytes > block_bytes:
        offsets_df = materialize(
            ordered_scan(materialized_df, [], ["_row"], {"_end": col("_size")})
        )
        for start in range(0, total_bytes, block_bytes):
            block_df = offsets_df.filter(
                col("_end").between(start + 1, start + block_bytes)
            ).select(queries.columns)
            if block := block_df.toArrow():
                yield block
        release(offsets_df)
    elif total_bytes:
        yield materialized_df.select(queries.columns).toArrow()
    release(materialized_df)


def _balanced_text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices of roughly equal byte size, to avoid a tiny slice at the end of a batch."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    target_bytes = total_bytes // (total_bytes // limit + 1) + int(sizes.max(initial=0))
    return bounded_slices(sizes, min(limit, target_bytes))
