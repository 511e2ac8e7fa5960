"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

STREAM_BATCH_BYTES = 256 * 2**30


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Check whether a folder exists and is not empty."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder, such as a table's snapshots; empty if the folder doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that executors resolve the path the same way as the driver."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with size-limited micro-batches, so a failure reprocesses at most one batch."""
    return spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", STREAM_BATCH_BYTES
    )
