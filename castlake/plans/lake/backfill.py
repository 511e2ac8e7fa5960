"""Backfill silver with snapshots that have landed but were never processed."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from castlake.plans.lake import silver
from castlake.plans.lake.ingest import land
from castlake.session import run_concurrently
from castlake.sources import landing, tables
from castlake.sources.catalogue import CHARACTERS, EVENTS, Dataset
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake, Table


class _SilverTableSpec(NamedTuple):
    table: Table
    source: Dataset
    build: Callable[[Lake, int, date], None]


_SILVER_TABLE_SPECS = {
    "silver_characters": _SilverTableSpec(
        SILVER_CHARACTERS, CHARACTERS, silver.build_characters
    ),
    "silver_events": _SilverTableSpec(SILVER_EVENTS, EVENTS, silver.build_events),
}


def import_history(lake: Lake, history: Mapping[str, DataFrame]) -> None:
    """Copy silver tables, keyed by name, into the lake's snapshot partitions, skipping existing snapshots."""

    def import_table(table_name: str) -> None:
        table = _SILVER_TABLE_SPECS[table_name].table
        lake.write_snapshots(
            table,
            history[table_name].filter(~col("uploaded_at").isin(lake.snapshots(table))),
        )

    run_concurrently(lake.spark, import_table, history)


def build_missing_snapshots(lake: Lake, run_date: date) -> dict[str, list[int]]:
    """Build each landed snapshot missing from a silver table, and return the built snapshots by table name."""

    def backfill_table(spec: _SilverTableSpec) -> list[int]:
        missing = sorted(
            set(landing.list_landed_snapshots(lake, spec.source))
            - set(lake.snapshots(spec.table))
        )
        run_concurrently(
            lake.spark, lambda snapshot: spec.build(lake, snapshot, run_date), missing
        )
        return missing

    return dict(
        zip(
            _SILVER_TABLE_SPECS,
            run_concurrently(lake.spark, backfill_table, _SILVER_TABLE_SPECS.values()),
        )
    )


def build_history_report(
    lake: Lake, built_snapshots: Mapping[str, list[int]]
) -> DataFrame:
    """Return row and distinct id counts for each silver snapshot, and whether it was backfilled or already existed."""

    def summarize_table(table_name: str) -> DataFrame:
        origin = when(
            col("uploaded_at").isin(built_snapshots[table_name]), "built"
        ).otherwise("kept")
        return (
            lake.read(_SILVER_TABLE_SPECS[table_name].table)
            .groupBy("uploaded_at")
            .agg(
                count("*").alias("row_count"),
                count_distinct("id").alias("distinct_ids"),
            )
            .select(
                lit(table_name).alias("table_name"),
                "uploaded_at",
                origin.alias("origin"),
                "row_count",
                "distinct_ids",
            )
        )

    return reduce(DataFrame.union, map(summarize_table, _SILVER_TABLE_SPECS))


def backfill_silver_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = silver.DEFAULT_RUN_DATE,
) -> DataFrame:
    """Import the silver history, backfill missing snapshots from landed pages, and return a per-snapshot report."""
    lake = Lake.at(spark, root)
    land(lake, data_dir)
    import_history(lake, tables.silver(spark, data_dir))
    return build_history_report(lake, build_missing_snapshots(lake, run_date))
