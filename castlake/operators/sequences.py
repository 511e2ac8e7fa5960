"""Generate rows for sequences of integers, years or days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from castlake.session import get_shuffle_partitions

BLOCK_ROWS = 100_000


def explode_range(
    df: DataFrame, end: Column, output_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repeat each row for every integer from 0 to `end` inclusive, dropping rows where `end` is null or negative.

    Ranges are split into blocks and repartitioned, so a very large range is expanded by many tasks
    and never held in a single array.
    """
    valid_df = df.withColumn("_last", end.cast("bigint")).filter(col("_last") >= 0)
    blocks_df = valid_df.withColumn(
        "_first", explode(sequence(lit(0), "_last", lit(block_rows)))
    )
    block_values = sequence(
        "_first", least(col("_first") + (block_rows - 1), col("_last"))
    )
    repartitioned_df = blocks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(output_col, explode(block_values)).drop(
        "_first", "_last"
    )


def fill_gaps(series_df: DataFrame, time_col: str) -> DataFrame:
    """Add a zero-filled row for each year or day missing between the first and last of a time series.

    The series must already be aggregated to one row per `time_col` value, which bounds its size
    by the number of calendar periods.
    """
    period = col(time_col)
    gap_end = coalesce(lead(time_col).over(Window.orderBy(time_col)) - 1, period)
    exploded_df = series_df.withColumn("_until", gap_end).withColumn(
        "_step", explode(sequence(period, "_until"))
    )
    is_original = col("_step") == period
    value_cols = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in series_df.columns
        if name != time_col
    ]
    return exploded_df.select(col("_step").alias(time_col), *value_cols)
