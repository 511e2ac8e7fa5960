"""The landing layer: one file per fetched page at landing/<dataset>/uploaded_at=<snapshot>/<file_name>.

Spark's writers cannot name their files and its readers skip empty ones, so tasks store, verify
and list pages themselves. Their task functions are closures over plain values, so executors need
PyArrow but not this package. Characters that are unsafe in a file's name are percent-encoded.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from castlake.sources import files, scratch
from castlake.sources.catalogue import DATASETS, PAGE_SCHEMA, Dataset
from castlake.sources.lake import Lake

_SAFE_NAME_PATTERN = r"[A-Za-z0-9_]+\.json"
_MAX_FILE_NAME_LENGTH = 255
_SNAPSHOT_PATH_PATTERN = r"/uploaded_at=(-?\d+)/[^/]+\z"
_OBJECT_STORE_SCHEMES = ("s3", "gcs", "abfs")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_STORED_FILE_SCHEMA = "dataset string, uploaded_at bigint, file_name string, size_bytes bigint, sha256 string"

# Spark assumes an open cost of 4 MB per file, but a page is only about 250 kB. Coalescing this
# many input splits keeps tasks and their output files reasonably sized.
_SPLITS_PER_TASK = 16


def has_safe_name() -> Column:
    """Check whether `file_name` consists of ASCII letters, digits and underscores followed by .json."""
    return col("file_name").rlike(rf"^{_SAFE_NAME_PATTERN}\z")


def store_pages(lake: Lake, pages: DataFrame) -> list[int]:
    """Write each page's raw body to its own file and return the affected snapshots.

    Existing files are overwritten. Each write is atomic, so tasks can safely be retried or run twice.
    """
    landing_uri = _get_landing_uri(lake)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(landing_uri)
        uploads_are_atomic = fs.type_name in _OBJECT_STORE_SCHEMES
        for batch in batches:
            for folder in batch["folder"].unique():
                fs.create_dir(f"{base_path}/{folder}")
            for folder, name, content in zip(
                batch["folder"], batch["name"], batch["body"]
            ):
                target_path = f"{base_path}/{folder}/{name}"
                staging_path = (
                    target_path
                    if uploads_are_atomic
                    else f"{base_path}/{folder}/.{uuid.uuid4().hex}"
                )
                with fs.open_output_stream(staging_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                if staging_path != target_path:
                    fs.move(staging_path, target_path)
            yield pa.record_batch({"uploaded_at": batch["uploaded_at"].unique()})

    files_df = pages.select(
        "uploaded_at", _folder(), _sanitize_file_name(), col("body").cast("binary")
    )
    written_snapshots = (
        files_df.mapInArrow(write_files, "uploaded_at bigint").distinct().collect()
    )
    return sorted(row.uploaded_at for row in written_snapshots)


def checksum_stored_files(lake: Lake, pages: DataFrame) -> DataFrame:
    """Read back each page's file and return its size and SHA-256 checksum."""
    landing_uri = _get_landing_uri(lake)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(landing_uri)
        for batch in batches:
            sizes, digests = [], []
            for folder, name in zip(batch["folder"], batch["name"]):
                with fs.open_input_file(f"{base_path}/{folder}/{name}") as stream:
                    content = stream.readall()
                sizes.append(len(content))
                digests.append(hashlib.sha256(content).hexdigest())
            with_sizes = batch.drop_columns(["folder", "name"]).append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            )
            yield with_sizes.append_column("sha256", pa.array(digests, pa.string()))

    paths_df = pages.select(
        "dataset", "uploaded_at", "file_name", _folder(), _sanitize_file_name()
    )
    return paths_df.mapInArrow(compute_checksums, _STORED_FILE_SCHEMA)


def list_landed_snapshots(lake: Lake, *datasets: Dataset) -> list[int]:
    """List the snapshots with pages in any of the given datasets (all by default), oldest first."""
    return sorted(
        {
            snapshot
            for dataset in datasets or DATASETS
            for snapshot in lake.snapshots_under(_get_dataset_folder(dataset))
        }
    )


def read_pages(
    lake: Lake,
    dataset: Dataset,
    snapshot: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Read a dataset's non-empty files for one snapshot (all by default) as pages; empty if none have landed.

    Only file names matching `pattern` are read. It defaults to the dataset's file pattern.

    Files are read whole and parsed by `pages.records` with an explicit schema, because Spark's JSON
    source would also accept records from files that are not a single JSON object.
    """
    spark = lake.spark
    base_path = f"{lake.root}/{_get_dataset_folder(dataset)}"
    folder = (
        base_path
        if snapshot is None
        else lake.snapshot_folder(_get_dataset_folder(dataset), snapshot)
    )
    if not files.exists(spark, folder):
        return scratch.empty(spark, PAGE_SCHEMA)
    reader = spark.read.format("binaryFile").schema(
        f"{_FILE_SCHEMA}, uploaded_at bigint"
    )
    files_df = reader.load(
        folder, basePath=base_path, pathGlobFilter=pattern or dataset.file_pattern
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    return _files_to_pages(files_df).coalesce(num_partitions)


def read_all_pages(
    lake: Lake, dataset: Dataset, snapshot: int | None = None
) -> DataFrame:
    """Read all landed pages regardless of file name, including empty files, which quality checks must see."""
    snapshots = [
        landed_snapshot
        for landed_snapshot in list_landed_snapshots(lake, dataset)
        if snapshot in (None, landed_snapshot)
    ]
    landing_uri = _get_landing_uri(lake)
    folder = dataset.name
    safe_name_regex = re.compile(_SAFE_NAME_PATTERN)

    def read_skipped_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(landing_uri)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for file_info in fs.get_file_info(
                FileSelector(f"{base_path}/{folder}/uploaded_at={snapshots[index]}")
            ):
                is_hidden = file_info.base_name.startswith(("_", "."))
                if file_info.is_file and (
                    safe_name_regex.fullmatch(file_info.base_name)
                    if is_hidden
                    else not file_info.size
                ):
                    with fs.open_input_file(file_info.path) as stream:
                        row = {
                            "path": file_info.path,
                            "modificationTime": file_info.mtime,
                            "content": stream.readall(),
                        }
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "uploaded_at": snapshots[index]}]
                    )

    schema = (
        "path string, modificationTime timestamp, content binary, uploaded_at bigint"
    )
    snapshot_indices = lake.spark.range(
        len(snapshots), numPartitions=max(len(snapshots), 1)
    )
    return read_pages(lake, dataset, snapshot, "*").union(
        _files_to_pages(snapshot_indices.mapInArrow(read_skipped_files, schema))
    )


def stream_pages(lake: Lake, dataset: Dataset) -> DataFrame:
    """Stream the same rows as `read_pages`, processing each file once, when it first lands."""
    reader = files.create_stream_reader(lake.spark, _FILE_SCHEMA).format("binaryFile")
    # Parse the snapshot from the path, because the stream may start before there is a partition to discover.
    files_df = reader.load(
        f"{lake.root}/{_get_dataset_folder(dataset)}/uploaded_at=*",
        recursiveFileLookup=True,
        pathGlobFilter=dataset.file_pattern,
    )
    snapshot = regexp_extract("path", _SNAPSHOT_PATH_PATTERN, 1).try_cast("bigint")
    return _files_to_pages(
        files_df.withColumn("uploaded_at", snapshot).dropna(subset="uploaded_at")
    )


def _files_to_pages(files_df: DataFrame) -> DataFrame:
    stored_name = substring_index("path", "/", -1)
    return files_df.select(
        coalesce(
            try_url_decode(replace(stored_name, lit("+"), lit("%2B"))), stored_name
        ).alias("file_name"),
        "uploaded_at",
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def _get_dataset_folder(dataset: Dataset) -> str:
    return f"landing/{dataset.name}"


def _folder() -> Column:
    return format_string("%s/uploaded_at=%d", "dataset", "uploaded_at").alias("folder")


def _sanitize_file_name() -> Column:
    """Escape `file_name` to prevent path traversal and stop readers treating it as a hidden file or a glob.

    A name over the length limit is shortened to a prefix, a hash and a suffix.
    """
    name = url_encode("file_name")
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"^\.": "%2E",
        r"^_|_\z": "%5F",
        r"^\z": "%",
    }.items():
        name = regexp_replace(name, pattern, replacement)
    name = when(has_safe_name(), col("file_name")).otherwise(name)
    shortened_name = concat(
        substring(name, 1, 100), sha2(name, 256), substring(name, -20, 20)
    )
    return (
        when(length(name) <= _MAX_FILE_NAME_LENGTH, name)
        .otherwise(shortened_name)
        .alias("name")
    )


def _get_landing_uri(lake: Lake) -> str:
    # PyArrow uses the s3 scheme in place of Hadoop's s3a and s3n.
    return re.sub(
        r"^s3[an]:", "s3:", files.to_absolute_uri(lake.spark, f"{lake.root}/landing")
    )
