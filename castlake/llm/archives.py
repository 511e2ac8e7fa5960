"""Write web pages to WARC files and index them into a capture history sorted by URL and timestamp."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    split,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    when,
    zeroifnull,
)

from castlake.llm.batches import map_batches
from castlake.llm.corpus import spread
from castlake.llm.merging import (
    BLOCK_LINES,
    FAN_IN,
    RUN_SCHEMA,
    lines_to_blocks,
    merge_runs,
)
from castlake.llm.warc_format import encode_record, format_index_line, read_records
from castlake.operators.joins import null_safe_join
from castlake.sources import files
from castlake.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 2**30
MAX_ARCHIVE_RECORDS = 100_000

_MANIFEST_SCHEMA = "filename string, n_records long, n_bytes long"
_DETAILS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, filename string, offset long, length long"
)
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    archive_records: int = MAX_ARCHIVE_RECORDS,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to new archives in `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest id (nulls last)
    become response records and the rest become revisit records. Null html is written as an empty payload, a null
    or empty URL as about:blank, and the date defaults to 1970-01-01 when there is no `fetched_at` timestamp.

    Only files listed in the manifest are read. Spark commits the manifest, so orphan files from failed tasks are ignored.
    """
    epoch_seconds = (
        lit(0) if fetched_at is None else zeroifnull(unix_seconds(fetched_at))
    )
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    date = concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
        "date"
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        date,
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = spread(pages).select(capture.alias("capture"), payload.alias("payload"))
    captures = captures.withColumn("digest", sha2("payload", 256))

    first_capture = min_by(
        "capture", struct(isnull("capture.page_id"), "capture")
    ).alias("original")
    by_digest = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = materialize(
        by_digest.agg(first_capture, count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    revisit_target = when(
        ~col("capture.page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records = null_safe_join(captures, originals, ["digest"], "left").withColumn(
        "original", revisit_target
    )

    write = partial(
        _write_partition,
        files.to_absolute_uri(pages.sparkSession, folder),
        archive_bytes,
        archive_records,
    )
    map_batches(records, write, _MANIFEST_SCHEMA).write.mode("append").parquet(
        f"{folder}/manifest"
    )


def read_capture_history(
    spark: SparkSession,
    folder: str,
    fan_in: int = FAN_IN,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return one row per record in the archives in `folder`, with its filename, offset and length.

    Each archive produces one sorted run of index lines, and the runs are merged. `position` increases, with gaps,
    by `url_key` and then `timestamp`, so it orders each URL's captures by time. Ties are broken deterministically.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    archives = materialize(
        manifest.select(monotonically_increasing_id().alias("run"), "filename")
    )
    n_archives = archives.count()
    build_runs = partial(
        _build_sorted_runs, files.to_absolute_uri(spark, folder), block_lines
    )
    runs = map_batches(
        archives.repartitionByRange(max(n_archives, 1), "run"), build_runs, RUN_SCHEMA
    )
    merged = merge_runs(runs, n_archives, fan_in, block_lines)
    lines = merged.select("block", posexplode("lines").alias("place", "line"))
    fields = split("line", " ", 3)
    return lines.select(
        from_json(fields[2], _DETAILS_SCHEMA).alias("details"),
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        (col("block") * block_lines + col("place")).alias("position"),
    ).select("details.*", "url_key", "timestamp", "position")


def _write_partition(
    folder: str, max_bytes: int, max_records: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        encode_record(**row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    for first_record in records:
        fs, path = FileSystem.from_uri(folder)
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= max_bytes or n_records >= max_records:
                    break
        yield pa.record_batch(
            {"filename": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_sorted_runs(
    folder: str, block_lines: int, archives: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for archive in chain.from_iterable(batch.to_pylist() for batch in archives):
        filename = archive["filename"]
        with fs.open_input_stream(
            f"{path}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            lines = sorted(
                format_index_line(record, filename) for record in read_records(stream)
            )
        yield from lines_to_blocks(archive["run"], lines, block_lines).to_batches()
