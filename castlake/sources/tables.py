"""Readers for job input tables.

`data_dir` is either a folder containing each table as <table>.parquet (a file or a folder), or a
lake root, in which case its landed files and silver tables are read. With `streaming=True`, the
table is read as a stream that picks up new files. If `snapshot` is given, only that snapshot is read.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from castlake.sources import files, landing
from castlake.sources.catalogue import DATASETS, PAGE_SCHEMA, Dataset
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake, Table


def silver_characters(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    return _read_silver(
        spark, data_dir, "silver_characters", SILVER_CHARACTERS, streaming
    )


def silver_events(
    spark: SparkSession,
    data_dir: str,
    streaming: bool = False,
    snapshot: int | None = None,
) -> DataFrame:
    return _filter_snapshot(
        snapshot,
        _read_silver(spark, data_dir, "silver_events", SILVER_EVENTS, streaming),
    )


def silver(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both silver tables, keyed by name."""
    return {
        "silver_characters": silver_characters(spark, data_dir),
        "silver_events": silver_events(spark, data_dir),
    }


def union_table_reports(
    report_fn: Callable[[DataFrame], DataFrame], tables_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply `report_fn` to each table and union the results, with `table_name` as the first column."""
    report_dfs = [
        report_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables_by_name.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def pages(
    spark: SparkSession,
    data_dir: str,
    *datasets: Dataset,
    streaming: bool = False,
    snapshot: int | None = None,
) -> DataFrame:
    """Read the pages of the given datasets (all by default), adding the dataset name as `dataset`."""
    page_dfs = [
        _read_pages(spark, data_dir, dataset, streaming, snapshot).withColumn(
            "dataset", lit(dataset.name)
        )
        for dataset in datasets or DATASETS
    ]
    return _filter_snapshot(snapshot, reduce(DataFrame.unionByName, page_dfs))


def refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the additional responses to retried page requests. These are not included in the landed pages."""
    return _read_parquet(
        spark, data_dir, "refetched_pages", PAGE_SCHEMA, streaming=False
    )


def _filter_snapshot(snapshot: int | None, df: DataFrame) -> DataFrame:
    return df if snapshot is None else df.filter(col("uploaded_at") == snapshot)


def _read_silver(
    spark: SparkSession, data_dir: str, table_name: str, table: Table, streaming: bool
) -> DataFrame:
    if not _is_in_lake(spark, data_dir, table_name):
        return _read_parquet(spark, data_dir, table_name, table.schema, streaming)
    lake = Lake(spark, data_dir)
    return lake.stream(table) if streaming else lake.read(table)


def _read_pages(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    streaming: bool,
    snapshot: int | None,
) -> DataFrame:
    if not _is_in_lake(spark, data_dir, dataset.table):
        return _read_parquet(spark, data_dir, dataset.table, PAGE_SCHEMA, streaming)
    lake = Lake(spark, data_dir)
    return (
        landing.stream_pages(lake, dataset)
        if streaming
        else landing.read_all_pages(lake, dataset, snapshot)
    )


def _is_in_lake(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    if files.exists(spark, f"{data_dir}/{table_name}.parquet"):
        return False
    return any(
        files.exists(spark, f"{data_dir}/{layer}") for layer in ("landing", "silver")
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, schema: str, streaming: bool
) -> DataFrame:
    path = f"{data_dir}/{table_name}.parquet"
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    if files.is_file(spark, path):
        # The file stream source accepts a single file only when its path is a glob pattern.
        path = f"{data_dir}/{{{table_name}}}.parquet"
    return files.create_stream_reader(spark, schema).parquet(path)
