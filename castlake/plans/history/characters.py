"""Character history as a change feed, an SCD Type 2 table, and a current-state table.

All three start from one row per snapshot and id, so the size of a window partitioned by id is
bounded by the number of snapshots.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from castlake.operators.ranking import max_row_per_group
from castlake.operators.snapshots import (
    filter_snapshots,
    resolve_snapshots,
    with_calendar,
)
from castlake.plans.views import CHARACTER_VALUE_COLUMNS, deduplicate_characters
from castlake.sources import tables
from castlake.sources.catalogue import CHARACTER_SCHEMA, COUNT_COLUMNS, COUNTS_SCHEMA
from castlake.sources.lake import Lake
from castlake.sources.versioned import VersionedTable


def current_characters(lake: Lake) -> VersionedTable:
    """Return the current-state table, which has one row for every character ever seen."""
    schema = f"{CHARACTER_SCHEMA}, first_seen bigint, last_seen bigint, active boolean"
    return VersionedTable(lake.spark, f"{lake.root}/history/current_characters", schema)


def get_version_history_table(lake: Lake) -> VersionedTable:
    """Return the history table, which has one row per character version."""
    schema = f"id bigint, version int, name string, description string, {COUNTS_SCHEMA}, valid_from bigint, valid_to bigint"
    return VersionedTable(lake.spark, f"{lake.root}/history/character_versions", schema)


def _with_adjacent_snapshots(characters: DataFrame) -> DataFrame:
    """Deduplicate characters and add `before` (previous snapshot's values) and `drops` (missing from the next)."""
    id_window = Window.partitionBy("id").orderBy("uploaded_at")
    was_present = lag("uploaded_at").over(id_window) == col("previous_at")
    return with_calendar(deduplicate_characters(characters), characters).withColumns(
        {
            "before": when(
                was_present, lag(struct(*CHARACTER_VALUE_COLUMNS)).over(id_window)
            ),
            "drops": ~lead("uploaded_at").over(id_window).eqNullSafe(col("next_at")),
        }
    )


def detect_character_changes(characters: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    previous = col("before")
    comics = col("comics_available")
    changed_columns = col("differing")
    changed_names = [
        when(~previous[name].eqNullSafe(col(name)), name)
        for name in CHARACTER_VALUE_COLUMNS
    ]
    diff_df = _with_adjacent_snapshots(characters).withColumn(
        "differing", when(previous.isNotNull(), concat_ws(",", *changed_names))
    )
    is_insert = previous.isNull() & col("previous_at").isNotNull()
    # Each row can emit an insert or update for its own snapshot, and a delete for the next if the id is missing there.
    upsert_record = struct(
        "uploaded_at",
        "id",
        when(changed_columns != "", "update").when(is_insert, "insert").alias("change"),
        changed_columns.alias("changed_columns"),
        previous["comics_available"].alias("old_comics"),
        comics.alias("new_comics"),
    )
    delete_record = struct(
        col("next_at").alias("uploaded_at"),
        "id",
        when(col("drops"), "delete").alias("change"),
        lit(None).alias("changed_columns"),
        comics.alias("old_comics"),
        lit(None).alias("new_comics"),
    )
    return diff_df.select(inline(array(upsert_record, delete_record))).dropna(
        subset="change"
    )


def character_versions(characters: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per run of consecutive snapshots in which a character is unchanged.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current version.
    """
    is_new_version = ~col("before").eqNullSafe(struct(*CHARACTER_VALUE_COLUMNS))
    id_window = Window.partitionBy("id").orderBy("uploaded_at")
    # Only rows that start a version or precede a deletion matter; each one closes the previous boundary row.
    boundaries = (
        _with_adjacent_snapshots(characters)
        .withColumn("opens", is_new_version)
        .filter("opens or drops")
    )
    closes_at = when(col("opens"), col("uploaded_at")).otherwise(col("next_at"))
    valid_to = when(col("drops"), col("next_at")).otherwise(
        lead(closes_at).over(id_window)
    )
    return (
        boundaries.withColumns({"valid_from": col("uploaded_at"), "valid_to": valid_to})
        .filter("opens")
        .withColumn("version", row_number().over(id_window))
        .select(
            "id",
            "version",
            "name",
            "description",
            *COUNT_COLUMNS,
            "valid_from",
            "valid_to",
        )
    )


def merge_snapshot(
    target_table: VersionedTable, characters: DataFrame, snapshot: int
) -> None:
    """Upsert one snapshot into the current-state table.

    Each id keeps its latest values from either side, so the merge is idempotent and snapshots can
    arrive out of order. Ids missing from the latest snapshot are retained and marked inactive.
    """
    existing_df = target_table.read()
    seen_columns = [
        col("uploaded_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    incoming_df = filter_snapshots(characters, snapshot).select(
        "id", *CHARACTER_VALUE_COLUMNS, *seen_columns
    )
    combined_df = existing_df.drop("active").unionByName(incoming_df)
    merged_df = max_row_per_group(
        combined_df,
        ["id"],
        ["last_seen", *CHARACTER_VALUE_COLUMNS],
        F.min("first_seen").alias("first_seen"),
    )
    latest_snapshot = combined_df.select(F.max("last_seen")).scalar()
    target_table.commit(
        merged_df.withColumn("active", col("last_seen") == latest_snapshot).select(
            *existing_df.columns
        )
    )


def character_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character inserts, updates and deletes between snapshots, for change data capture (CDC) consumers."""
    return detect_character_changes(tables.silver_characters(spark, data_dir))


def character_current_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Upsert the given snapshot (by default, each in turn) into the current-state table and return its rows."""
    characters = tables.silver_characters(spark, data_dir)
    target_table = current_characters(Lake.at(spark, root))
    for uploaded_at in resolve_snapshots(snapshot, characters):
        merge_snapshot(target_table, characters, uploaded_at)
    return target_table.read()


def character_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 character history from the snapshots, write it, and return its rows."""
    history_table = get_version_history_table(Lake.at(spark, root))
    history_table.commit(character_versions(tables.silver_characters(spark, data_dir)))
    return history_table.read()
