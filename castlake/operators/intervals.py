"""Sweep-line operators for date intervals from `first_day` to `last_day`, inclusive.

Intervals are first aggregated to one row per group and day, so window partitions are bounded by
the number of calendar days, regardless of how many intervals a group has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lead,
    lit,
    struct,
    when,
)


def merge_intervals(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping and adjacent intervals.

    Returns `first_day`, `last_day`, the number of `intervals` merged, and `idle_days` since the
    group's previous merged interval.
    """
    by_day = intervals.groupBy(*group_cols, "first_day").agg(
        F.max("last_day").alias("last_day"), count("*").alias("intervals")
    )
    window = Window.partitionBy(*group_cols).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = by_day.withColumn("idle_days", datediff("first_day", previous_max_end) - 1)
    has_gap = col("idle_days") > 0
    return (
        gaps.withColumn("_span", count_if(has_gap).over(window))
        .groupBy(*group_cols, "_span")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("intervals").alias("intervals"),
            F.max(when(has_gap, col("idle_days"))).alias("idle_days"),
        )
        .drop("_span")
    )


def daily_changes(intervals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the number of intervals `started` and the net `change` in active intervals per group and `day`."""
    start_event = struct(col("first_day").alias("day"), lit(1).alias("change"))
    end_event = struct(date_add("last_day", 1).alias("day"), lit(-1).alias("change"))
    events = intervals.select(*group_cols, inline(array(start_event, end_event)))
    return events.groupBy(*group_cols, "day").agg(
        count_if(col("change") > 0).alias("started"), F.sum("change").alias("change")
    )


def concurrency_steps(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's concurrency as a step function: `running` intervals are active for `days` days from `day`."""
    window = Window.partitionBy(*group_cols).orderBy("day")
    return daily_changes(intervals, group_cols).withColumns(
        {
            "running": F.sum("change").over(window),
            "days": datediff(lead("day").over(window), "day"),
        }
    )
