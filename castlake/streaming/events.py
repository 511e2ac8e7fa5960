"""Streaming jobs that update the event tables as their input arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, array_size, col, lit, posexplode
from pyspark.sql.streaming import DataStreamWriter

from castlake.plans.lake import casts
from castlake.plans.views import explode_years, with_dates
from castlake.sources import tables
from castlake.sources.catalogue import EVENTS, OVERFLOW
from castlake.sources.versioned import UpsertTable, VersionedTable
from castlake.streaming.job import StreamJob


class EventCasts(StreamJob):
    """Builds each event's cast from event pages and overflow pages, regardless of arrival order.

    Each member is stored as one row with its source, so no cast is ever held in memory. Per-event
    counts determine the effective source: the batch containing an event's first overflow record
    supersedes its inline members without rewriting any stored rows.
    """

    datasets = (EVENTS, OVERFLOW)

    @property
    def _entries(self) -> VersionedTable:
        return self._table("entries", casts.ENTRY_SCHEMA)

    @property
    def _tallies(self) -> UpsertTable:
        return self._upsert_table(
            "tallies", casts.MEMBER_COUNT_SCHEMA, casts.merge_tallies
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return casts.explode_cast_entries(
            casts.extract_cast_lists(stream_df)
        ).writeStream.foreachBatch(self._store)

    def _store(self, entries_df: DataFrame, batch_id: int) -> None:
        self._entries.commit_once(entries_df, batch_id)
        self._tallies.upsert(
            casts.to_member_counts(self._entries.read_versions([batch_id])), batch_id
        )

    def result(self) -> DataFrame:
        """Return the member `source` and member count for each listed event."""
        return casts.resolve_cast_sources(self._tallies.read())

    def members(self) -> DataFrame:
        """Return one row per member from each event's effective source."""
        entries_df = self._entries.read_up_to(self._tallies.log.latest_version())
        cast_lists_df = entries_df.dropna(subset="member").withColumn(
            "members", array("member")
        )
        return casts.select_effective_members(cast_lists_df, self._tallies.read())


class CharactersPerYear(StreamJob):
    """Maintains exact distinct counts of the characters and events ever listed for each year.

    Previously seen (year, id) pairs are stored in a table, so executors keep no state. Each batch inserts
    only new pairs, tagged with its batch id, and increments the counts by those pairs.
    """

    arrival = "uploaded_at"

    def source(self, data_dir: str, streaming: bool) -> DataFrame:
        events_df = tables.silver_events(self.spark, data_dir, streaming)
        member_ids = col("characters.character_id").alias("member_ids")
        return events_df.select("uploaded_at", "id", "start_at", "end_at", member_ids)

    @property
    def _counts(self) -> UpsertTable:
        schema = "event_year int, distinct_characters bigint, distinct_events bigint"
        agg_exprs = [
            F.sum(column).alias(column)
            for column in ("distinct_characters", "distinct_events")
        ]
        return self._upsert_table(
            "counts", schema, lambda df: df.groupBy("event_year").agg(*agg_exprs)
        )

    @property
    def _seen(self) -> UpsertTable:
        schema = "event_year int, is_event boolean, id string, batch bigint"
        return self._upsert_table("seen", schema, lambda df: df)

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        # Position 0 holds the event id, followed by the member ids.
        ids = array_prepend("member_ids", col("id").cast("string"))
        exploded_df = explode_years(
            with_dates(stream_df.filter(array_size("member_ids") > 0))
        ).select("event_year", posexplode(ids).alias("position", "id"))
        pairs_df = exploded_df.select(
            "event_year", (col("position") == 0).alias("is_event"), "id"
        ).dropna()
        return pairs_df.writeStream.foreachBatch(self._count_new)

    def _count_new(self, pairs_df: DataFrame, batch_id: int) -> None:
        new_pairs_df = pairs_df.distinct().join(
            self._seen.read(), pairs_df.columns, "left_anti"
        )
        self._seen.upsert(
            new_pairs_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        increments_df = (
            self._seen.log.read_versions([batch_id])
            .filter(col("batch") == batch_id)
            .select(
                "event_year",
                (~col("is_event")).cast("bigint").alias("distinct_characters"),
                col("is_event").cast("bigint").alias("distinct_events"),
            )
        )
        self._counts.upsert(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_event_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event and overflow pages, restarting midway, and return each cast's source and size."""
    return EventCasts(spark).replay(data_dir)


def stream_characters_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver events, restarting midway, and return distinct character and event counts per year."""
    return CharactersPerYear(spark).replay(data_dir)
