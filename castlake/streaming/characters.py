"""Streaming jobs that update the character tables as pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from castlake.functions.dates import parse_timestamp
from castlake.functions.json import nullable_struct
from castlake.operators.ranking import max_row_per_group
from castlake.plans.lake.silver import flatten_characters
from castlake.sources.catalogue import CHARACTER_SCHEMA, CHARACTERS, OVERFLOW
from castlake.sources.pages import INTEGER, TEXT, records
from castlake.sources.versioned import UpsertTable
from castlake.streaming.job import StreamJob


class SilverCharacters(StreamJob):
    """Appends every character record to a table partitioned by snapshot.

    The file sink logs the files of each committed batch and readers see only those files, which
    gives exactly-once output across restarts.
    """

    datasets = (CHARACTERS,)

    _SCHEMA = f"uploaded_at bigint, file_name string, position int, {CHARACTER_SCHEMA}"

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            flatten_characters(stream_df)
            .writeStream.format("parquet")
            .partitionBy("uploaded_at")
        )
        return writer.option("path", f"{self.folder}/characters")

    def result(self) -> DataFrame:
        characters_df = self.spark.read.schema(self._SCHEMA).parquet(
            f"{self.folder}/characters"
        )
        return characters_df.select(
            "uploaded_at", *characters_df.drop("uploaded_at").columns
        )


class LatestCharacters(StreamJob):
    """Keeps each character's most recently modified record, so a stale page never overwrites newer data."""

    datasets = (CHARACTERS, OVERFLOW)

    _RECORD = nullable_struct(
        id=INTEGER, name=TEXT, modified=TEXT, comics=nullable_struct(available=INTEGER)
    )
    _FRESHNESS = ("modified_at", "uploaded_at", "comics_available", "name")

    @property
    def _latest(self) -> UpsertTable:
        schema = "id bigint, modified_at timestamp, uploaded_at bigint, comics_available bigint, name string"
        return self._upsert_table(
            "latest", schema, lambda df: max_row_per_group(df, ["id"], self._FRESHNESS)
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = (
            records(stream_df, self._RECORD)
            .filter(col("id").isNotNull())
            .withColumns(
                {
                    "modified_at": parse_timestamp("modified"),
                    "comics_available": col("comics.available"),
                }
            )
        )
        return updates_df.select("id", *self._FRESHNESS).writeStream.foreachBatch(
            self._latest.upsert
        )

    def result(self) -> DataFrame:
        return self._latest.read()


def stream_silver_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream character pages into the silver table, restarting midway, and return the table."""
    return SilverCharacters(spark).replay(data_dir)


def stream_latest_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream character and overflow pages, restarting midway, and return the latest record for each id."""
    return LatestCharacters(spark).replay(data_dir)
