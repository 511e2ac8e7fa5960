"""Detect and forward-fill records missed by a fetch: absent from some snapshots, but present before and after."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, explode, lag, sequence

from castlake.operators.joins import null_safe_join
from castlake.operators.snapshots import build_snapshot_calendar, with_calendar
from castlake.plans.views import deduplicate_characters
from castlake.sources import tables
from castlake.sources.catalogue import COUNT_COLUMNS
from castlake.sources.scratch import materialize


def absences(table: DataFrame) -> DataFrame:
    """Return one row per gap: consecutive snapshots missing an id that is present both before and after."""
    id_window = Window.partitionBy("id").orderBy("uploaded_at")
    presence_df = with_calendar(table.select("uploaded_at", "id").distinct(), table)
    return presence_df.select(
        "id",
        lag("uploaded_at").over(id_window).alias("last_before"),
        col("uploaded_at").alias("first_after"),
        (col("ordinal") - lag("ordinal").over(id_window) - 1).alias("missed"),
    ).filter(col("missed") > 0)


def forward_fill_missing_characters(characters: DataFrame) -> DataFrame:
    """Return a row for each snapshot in a character's gaps, with values from the `carried_from` snapshot."""
    gaps = materialize(
        absences(characters).withColumnRenamed("last_before", "uploaded_at")
    )
    join_keys = ["id", "uploaded_at"]
    last_known_df = deduplicate_characters(
        null_safe_join(characters, gaps.select(*join_keys), join_keys, "left_semi")
    )
    missed_ordinals = sequence(col("ordinal") + 1, col("ordinal") + col("missed"))
    fill_columns = ["id", "name", "description", *COUNT_COLUMNS]
    filled_df = with_calendar(last_known_df.join(gaps, join_keys), characters).select(
        *fill_columns,
        col("uploaded_at").alias("carried_from"),
        explode(missed_ordinals).alias("ordinal")
    )
    return filled_df.join(
        broadcast(build_snapshot_calendar(characters)), "ordinal"
    ).select("uploaded_at", *fill_columns, "carried_from")


def presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters and events that disappear and reappear, indicating a failed fetch, not a deletion."""
    return tables.union_table_reports(absences, tables.silver(spark, data_dir))


def patch_lost_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to add to silver so that a failed page doesn't drop characters from a day's rankings."""
    return forward_fill_missing_characters(tables.silver_characters(spark, data_dir))
