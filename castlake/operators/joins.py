"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from castlake.session import get_shuffle_partitions
from castlake.sources.scratch import materialize, materialize_with_metrics, release

TILE_ROWS = 1024
SLICE_ROWS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on the `on` columns using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no downstream operator depends on the join's partitioning. A plain join to an aggregate
    on the same key fails both conditions. Null-safe keys use their own partitioning expressions,
    so this join can always be split, and `right` is still broadcast if it turns out to be small.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = " and ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def null_safe_shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` as a sort-merge join, to avoid broadcasts in iterative algorithms.

    Spark limits the size of each broadcast but not their total, and all of them pass through the driver.
    """
    return null_safe_join(left, right.hint("merge"), on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys on both sides.

    A skewed key's matches are split into a grid of tiles of about `tile_rows` rows per side, and the tiles
    are distributed across the cluster. Both inputs are read twice, so they should be cheap or materialised.
    """
    is_left = col("_is_left")
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*on).agg(
        ceil(count_if(is_left) / tile_rows).alias("_lines"),
        ceil(count_if(~is_left) / tile_rows).alias("_columns"),
    )
    skewed_keys = materialize(grid_sizes.filter(col("_lines") * col("_columns") > 1))
    tile_keys = [*on, "_line", "_column"]

    def assign_tiles(df: DataFrame, hash_dim: str, replicate_dim: str) -> DataFrame:
        """Hash each row to one index along `hash_dim` of its key's grid and replicate it along `replicate_dim`."""
        with_grid_sizes = null_safe_join(df, skewed_keys, on, "left").fillna(
            1, ["_lines", "_columns"]
        )
        salted = with_grid_sizes.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{hash_dim}s")).alias(hash_dim),
            explode(sequence(lit(0), col(f"{replicate_dim}s") - 1)).alias(
                replicate_dim
            ),
        )
        # A tile's output is much larger than its input, so fix the partition count to stop AQE from coalescing.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    joined = (
        assign_tiles(left, "_line", "_column")
        .hint("merge")
        .join(assign_tiles(right, "_column", "_line"), tile_keys)
    )
    return joined.drop("_line", "_column")


class Resident:
    """A materialised table that is pre-partitioned by `key`, so that repeated joins shuffle only the other side.

    Keys with more than `rows_per_salt` rows are salted, and the other side's matching row is replicated for each salt.
    The partitions are cached within a `with` block; a lost partition is recomputed from the materialised table.
    """

    def __init__(self, table: DataFrame, key: str, rows_per_salt: int = SLICE_ROWS):
        self._key = key
        salt_counts = table.groupBy(key).agg(
            ceil(count("*") / rows_per_salt).alias("_slices")
        )
        self._crowded, self._found = materialize_with_metrics(
            salt_counts.filter(col("_slices") > 1), keys=count("*")
        )
        salt = pmod(xxhash64(*table.columns), col("_slices"))
        salted = self._sliced(table, salt).repartition(
            get_shuffle_partitions(table.sparkSession), key, "_slice"
        )
        self._rows = salted.sortWithinPartitions(key, "_slice")

    def __enter__(self) -> "Resident":
        self._rows.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._rows.unpersist()
        release(self._crowded)

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join to `other`, which must have at most one row per key."""
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        return self._rows.join(
            self._sliced(other, all_salts), [self._key, "_slice"]
        ).drop("_slice")

    def _sliced(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._found["keys"]:
            with_salt_counts = null_safe_join(
                df, self._crowded, [self._key], "left"
            ).fillna(1, "_slices")
        else:
            with_salt_counts = df.withColumn("_slices", lit(1).cast("bigint"))
        return with_salt_counts.withColumn("_slice", salt).drop("_slices")
