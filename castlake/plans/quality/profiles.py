"""Table-level profiling of silver: row counts and column statistics per snapshot."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField

from castlake.functions.text import is_null_or_empty
from castlake.sources import tables

_DIGEST_BYTES = 32
_ROW_COUNT_COLUMNS = ("row_count", "repeated_rows", "unnamed_rows")


@dataclass(frozen=True)
class Tolerances:
    """Maximum percentages of duplicate rows, missing names and row count change allowed in a snapshot."""

    repeated: int = 1
    unnamed: int = 5
    size_change: int = 5


DEFAULT_TOLERANCES = Tolerances()


def check_row_counts(
    named_tables: Mapping[str, DataFrame], tolerances: Tolerances = DEFAULT_TOLERANCES
) -> DataFrame:
    """Check row counts for every snapshot found in any table. Each table needs an `id` and a `name` or `title`."""
    # Fan out each row to every table name so that tables missing a snapshot get zero counts.
    is_source_table = col("measured") == col("table_name")
    counts = (
        tables.union_table_reports(_compute_row_counts, named_tables)
        .withColumnRenamed("table_name", "measured")
        .withColumn("table_name", explode(lit(list(named_tables))))
        .groupBy("table_name", "uploaded_at")
        .agg(
            *(
                F.sum(when(is_source_table, col(col_name)).otherwise(0)).alias(col_name)
                for col_name in _ROW_COUNT_COLUMNS
            )
        )
    )
    row_count = col("row_count")
    previous_count = col("previous_count")
    passed = (
        (row_count > 0)
        & (col("repeated_rows") * 100 <= row_count * tolerances.repeated)
        & (col("unnamed_rows") * 100 <= row_count * tolerances.unnamed)
        & (
            previous_count.isNull()
            | (
                F.abs(row_count - previous_count) * 100
                <= previous_count * tolerances.size_change
            )
        )
    )
    snapshot_window = Window.partitionBy("table_name").orderBy("uploaded_at")
    return counts.withColumn(
        "previous_count", lag(row_count).over(snapshot_window)
    ).withColumn("passed", passed)


def _compute_row_counts(table: DataFrame) -> DataFrame:
    name_col = col("name" if "name" in table.columns else "title")
    return table.groupBy("uploaded_at").agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("id")).alias("repeated_rows"),
        count_if(is_null_or_empty(name_col)).alias("unnamed_rows"),
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Profile string and bigint columns per snapshot: null, blank and distinct counts, and min/max value or length.

    All columns are profiled in a single scan.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profiled_fields = [
        field
        for field in table.drop("uploaded_at").schema
        if field.dataType in (LongType(), StringType())
    ]
    unpivoted = table.select(
        "uploaded_at", inline(array(*map(_normalize_value, profiled_fields)))
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("uploaded_at", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("size").isNull()).alias("null_count"),
            count("size").alias("distinct_count"),
            count_rows_where(col("blank")).alias("blank_count"),
            F.min("size").alias("min_value"),
            F.max("size").alias("max_value"),
        )
    )


def _normalize_value(field: StructField) -> Column:
    """Convert a value to a struct common to all columns. Long strings are SHA-256 hashed to keep the shuffle small."""
    value = col(field.name)
    size = value
    text = lit(None).cast("binary")
    is_blank = lit(False)
    if field.dataType == StringType():
        size = length(value).cast("bigint")
        is_blank = trim(value) == ""
        is_short = octet_length(value) < _DIGEST_BYTES
        text = when(is_short, value.cast("binary")).otherwise(unhex(sha2(value, 256)))
    name = lit(field.name)
    return struct(
        name.alias("column_name"),
        size.alias("size"),
        text.alias("text"),
        is_blank.alias("blank"),
    )


def silver_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each silver snapshot's row count, duplicates and missing names are within tolerance."""
    return check_row_counts(tables.silver(spark, data_dir))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-snapshot statistics for the string and bigint columns of both silver tables."""
    return tables.union_table_reports(column_profile, tables.silver(spark, data_dir))
