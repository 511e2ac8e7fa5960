"""List, filter and align the snapshots in a table.

There is one snapshot per daily run, so snapshot lists and calendars grow by only a few hundred
rows a year regardless of catalogue size. This makes them safe to broadcast or iterate over.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def build_snapshot_calendar(*dfs: DataFrame) -> DataFrame:
    """Return one row per snapshot in any input, with a 1-based `ordinal`, `previous_at` and `next_at`."""
    snapshot_window = Window.orderBy("uploaded_at")
    return _distinct_snapshots(dfs).select(
        "uploaded_at",
        row_number().over(snapshot_window).alias("ordinal"),
        lag("uploaded_at").over(snapshot_window).alias("previous_at"),
        lead("uploaded_at").over(snapshot_window).alias("next_at"),
    )


def with_calendar(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Join each row to the snapshot calendar of `reference_df`."""
    return df.join(broadcast(build_snapshot_calendar(reference_df)), "uploaded_at")


def list_snapshots(*dfs: DataFrame) -> list[int]:
    """Return the distinct snapshots across all inputs, oldest first."""
    return sorted(row.uploaded_at for row in _distinct_snapshots(dfs).collect())


def resolve_snapshots(snapshot: int | None, *dfs: DataFrame) -> list[int]:
    """Return the snapshots to process: `snapshot` if given, otherwise all snapshots in the inputs."""
    if snapshot is None:
        return list_snapshots(*dfs)
    if all(filter_snapshots(df, snapshot).isEmpty() for df in dfs):
        raise LookupError(f"The input has no snapshot {snapshot}.")
    return [snapshot]


def filter_snapshots(df: DataFrame, *snapshots: int) -> DataFrame:
    """Filter to the given snapshots. The predicate is pushed down to prune partitions and row groups."""
    return df.filter(col("uploaded_at").isin(list(snapshots)))


def as_of(df: DataFrame, epoch_seconds: int | None = None) -> DataFrame:
    """Return the latest snapshot at or before `epoch_seconds` (default: latest overall), or no rows if none exists."""
    eligible_snapshots = [
        snapshot
        for snapshot in list_snapshots(df)
        if epoch_seconds is None or snapshot <= epoch_seconds
    ]
    return filter_snapshots(df, *eligible_snapshots[-1:])


def align_with_previous_snapshot(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Align each snapshot of `reference_df`, except the first, with the previous snapshot.

    Each row is emitted under its own `uploaded_at` with `is_current` true, and under the next
    snapshot with `is_current` false. Grouping the result compares two snapshots without a self-join.
    """
    current_at = when(col("previous_at").isNotNull(), col("uploaded_at"))
    as_current = struct(current_at.alias("at"), lit(True).alias("is_current"))
    as_previous = struct(col("next_at").alias("at"), lit(False).alias("is_current"))
    value_cols = [column for column in df.columns if column != "uploaded_at"]
    aligned_df = with_calendar(df, reference_df).select(
        inline(array(as_current, as_previous)), *value_cols
    )
    return aligned_df.withColumnRenamed("at", "uploaded_at").filter(
        col("uploaded_at").isNotNull()
    )


def _distinct_snapshots(dfs: tuple[DataFrame, ...]) -> DataFrame:
    return reduce(DataFrame.union, (df.select("uploaded_at") for df in dfs)).distinct()
