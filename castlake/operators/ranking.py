"""Top-k, row numbers and running totals that never sort an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from castlake.operators.joins import null_safe_join
from castlake.session import get_shuffle_partitions
from castlake.sources.scratch import materialize


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, or overall if `per` is empty, with a 1-based rank in `place`.

    Spark limits each input partition to `k` rows per group before the shuffle, provided `k` does
    not exceed spark.sql.optimizer.windowGroupLimitThreshold (1000 by default).
    """
    if not per:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def max_row_per_group(
    df: DataFrame, per: Sequence[str], compare_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's maximum row by `compare_cols` (in order, nulls lowest), plus any `extra_aggs`."""
    agg_df = df.groupBy(*per).agg(
        F.max(struct(*compare_cols)).alias("_greatest"), *extra_aggs
    )
    return agg_df.select(
        *(
            "_greatest.*" if column == "_greatest" else column
            for column in agg_df.columns
        )
    )


def ordered_scan(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by `per` and ordered by `order`, scaling to groups of any size.

    Each mapping is keyed by output column name:

    * `running`: non-null expressions to sum cumulatively, including the current row.
    * `overall`: non-null expressions to sum over the entire group.
    * `previous`: columns to lag by one row.

    `order` is ascending and must be unique within a group. Rows are range-partitioned and each
    partition is scanned independently. When a group spans partitions, each of its segments is
    adjusted with the partial aggregates of the others.
    """
    overall, previous = overall or {}, previous or {}
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*per, *order).withColumn("_range", spark_partition_id())
    )
    segment_keys = [*per, "_range"]
    partial_aggs_df = partitioned_df.groupBy(*segment_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in {**running, **overall}.items()),
        *(
            max_by(column, struct(*order)).alias(name)
            for name, column in previous.items()
        ),
    )

    group_window = Window.partitionBy(*per)
    ordered_group_window = group_window.orderBy("_range")
    carry = struct(
        *(
            (F.sum(name).over(ordered_group_window) - col(name)).alias(name)
            for name in running
        ),
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in overall),
        *(lag(name).over(ordered_group_window).alias(name) for name in previous),
    )
    carry_df = partial_aggs_df.select(
        *segment_keys,
        carry.alias("_carry"),
        count("*").over(group_window).alias("_pieces"),
    )
    # Safe to broadcast: only one group can cross each range boundary, so there are at most two rows per partition.
    spanning_df = broadcast(carry_df.filter(col("_pieces") > 1).drop("_pieces"))

    segment_window = Window.partitionBy(*segment_keys)
    ordered_segment_window = segment_window.orderBy(*order)
    running_window = ordered_segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {
        name: F.sum(expr).over(window) + zeroifnull(f"_carry.{name}")
        for window, exprs in ((running_window, running), (segment_window, overall))
        for name, expr in exprs.items()
    }
    is_first_row = F.row_number().over(ordered_segment_window) == 1
    for name, column in previous.items():
        output_cols[name] = when(is_first_row, col(f"_carry.{name}")).otherwise(
            lag(column).over(ordered_segment_window)
        )
    # Assign one range per task; hash partitioning would give some tasks several and leave others empty.
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return (
        null_safe_join(repartitioned_df, spanning_df, segment_keys, "left")
        .withColumns(output_cols)
        .drop("_range", "_carry")
    )


def with_row_numbers(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. `size` optionally names a column for the group's row count."""
    return ordered_scan(
        df,
        per,
        order,
        running={output_col: lit(1)},
        overall={size: lit(1)} if size else None,
    )
