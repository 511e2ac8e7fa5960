"""Base class for streaming jobs, providing a working directory and run modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from castlake.sources import scratch, tables
from castlake.sources.catalogue import DATASETS, Dataset
from castlake.sources.versioned import UpsertTable, VersionedTable


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint share one directory. Reusing the directory resumes the job."""

    # The page datasets to read, and the column that defines arrival order.
    datasets: tuple[Dataset, ...] = DATASETS
    arrival = "landed_at"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch.create_temp_folder(spark, "stream")

    def source(self, data_dir: str, streaming: bool) -> DataFrame:
        """Read the job's input from the tables in `data_dir`."""
        return tables.pages(self.spark, data_dir, *self.datasets, streaming=streaming)

    @abstractmethod
    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a checkpointed stream writer. The caller sets the trigger and starts the query."""
        return self._sink(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    def follow(self, data_dir: str) -> DataFrame:
        """Process the new files in the input tables and return the result."""
        self.catch_up(self.source(data_dir, streaming=True))
        return self.result()

    def replay(self, data_dir: str) -> DataFrame:
        """Simulate a restart on a new job: process the earlier half of the input, stop, and resume with the rest."""
        input_df = self.source(data_dir, streaming=False)
        staging_dir = scratch.create_temp_folder(self.spark, "inbox")
        arrival_seconds = col(self.arrival).cast("bigint")
        is_early = arrival_seconds <= lit(
            input_df.select(percentile_approx(arrival_seconds, 0.5)).first()[0]
        )
        for split_df in (input_df.filter(is_early), input_df.filter(~is_early)):
            split_df.write.mode("append").parquet(staging_dir)
            self.catch_up(
                self.spark.readStream.schema(input_df.schema).parquet(staging_dir)
            )
        return self.result()

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def _upsert_table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> UpsertTable:
        return UpsertTable(self._table(name, schema), merge_fn)
