"""Data for the dashboard's four charts, in a common long format that any plotting tool can read.

* appearances: a grouped bar chart of each top character's four count metrics.
* event_days: a bar chart of each top character's total event days.
* characters_per_year: a line chart of distinct characters per year.
* heatmap: each top character's event counts by decade.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from castlake.functions.dates import floor_year
from castlake.plans.lake import gold
from castlake.session import run_concurrently
from castlake.sources import tables
from castlake.sources.catalogue import COUNT_COLUMNS
from castlake.sources.lake import Lake, Table

_POINT_SCHEMA = "uploaded_at bigint, chart string, character_name string, event_year int, metric string, value bigint"
_AXIS_TYPES = {"character_name": "string", "event_year": "int"}

CHART_TABLES = {
    chart: Table("gold", _POINT_SCHEMA, f"plots/{chart}")
    for chart in ("appearances", "event_days", "characters_per_year", "heatmap")
}


def build_chart_points(chart: str, gold_df: DataFrame, *metrics: str) -> DataFrame:
    """Unpivot a gold table into one point per row and metric, filling missing axis columns with null."""
    axes = [
        axis if axis in gold_df.columns else lit(None).cast(dtype).alias(axis)
        for axis, dtype in _AXIS_TYPES.items()
    ]
    wide_df = gold_df.select("uploaded_at", lit(chart).alias("chart"), *axes, *metrics)
    return wide_df.unpivot(
        ["uploaded_at", "chart", *_AXIS_TYPES], list(metrics), "metric", "value"
    )


def aggregate_heatmap_cells(
    top_character_years: DataFrame, bin_width: int = 10
) -> DataFrame:
    """Sum the yearly event counts (q3) into bins of years. An event counts once for each year it spans."""
    group_keys = [
        "uploaded_at",
        "character_name",
        floor_year(col("event_year"), bin_width).alias("event_year"),
    ]
    return top_character_years.groupBy(*group_keys).agg(
        F.sum("distinct_events").alias("distinct_events")
    )


def pivot_by_decade(
    top_character_years: DataFrame, start_year: int = 1970, end_year: int = 2030
) -> DataFrame:
    """Pivot the yearly event counts (q3) to a column per decade in [start_year, end_year), plus one on each side."""
    year = col("event_year")
    before_label = f"before_{start_year}"
    after_label = f"from_{end_year}"
    decade_label = (
        when(year < start_year, before_label)
        .when(year >= end_year, after_label)
        .otherwise(format_string("d%d", floor_year(year)))
    )
    pivot_values = [
        before_label,
        *(f"d{decade}" for decade in range(start_year, end_year, 10)),
        after_label,
    ]
    by_name = top_character_years.withColumn("heading", decade_label).groupBy(
        "uploaded_at", "character_name"
    )
    return (
        by_name.pivot("heading", pivot_values)
        .sum("distinct_events")
        .fillna(0, pivot_values)
    )


def build_charts(lake: Lake, snapshots: Sequence[int]) -> None:
    """Rebuild the chart tables for the given snapshots from the stored gold tables."""
    totals = lake.read(gold.TOP_CHARACTER_TOTALS, snapshots)
    sources = {
        "appearances": (totals, *COUNT_COLUMNS),
        "event_days": (totals, "total_event_days"),
        "characters_per_year": (
            lake.read(gold.CHARACTERS_PER_YEAR, snapshots),
            "distinct_characters",
        ),
        "heatmap": (
            aggregate_heatmap_cells(lake.read(gold.TOP_CHARACTER_YEARS, snapshots)),
            "distinct_events",
        ),
    }

    def write_chart(chart: str) -> None:
        lake.write_summary(
            CHART_TABLES[chart], snapshots, build_chart_points(chart, *sources[chart])
        )

    run_concurrently(lake.spark, write_chart, CHART_TABLES)


def read_charts(lake: Lake, snapshots: Sequence[int] | None = None) -> DataFrame:
    """Read the points of all charts for the given snapshots, or for all snapshots by default."""
    return reduce(
        DataFrame.unionByName,
        (lake.read(table, snapshots) for table in CHART_TABLES.values()),
    )


def dashboard_tables_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Build the gold tables, derive the four chart tables from them, and return the stored chart points."""
    lake = Lake.at(spark, root)
    snapshots = gold.build_gold_from_inputs(lake, data_dir, snapshot)
    build_charts(lake, snapshots)
    return read_charts(lake, snapshots)


def heatmap_decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top characters' yearly event counts as a matrix of names by decades."""
    top_characters = gold.get_top_characters(tables.silver_characters(spark, data_dir))
    return pivot_by_decade(
        gold.build_top_character_years(
            gold.aggregate_top_character_activity(
                top_characters, tables.silver_events(spark, data_dir)
            )
        )
    )
