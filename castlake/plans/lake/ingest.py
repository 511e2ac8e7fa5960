"""Ingest fetched pages into the landing layer."""

from pyspark.sql import Column, DataFrame, SparkSession

from castlake.sources import files, landing, tables
from castlake.sources.catalogue import Dataset
from castlake.sources.lake import Lake


def land(
    lake: Lake,
    data_dir: str,
    *datasets: Dataset,
    snapshot: int | None = None,
    only: Column | None = None,
) -> list[int]:
    """Ingest the pages of the given datasets and snapshot (all by default) and return the landed snapshots."""
    if files.to_absolute_uri(lake.spark, data_dir) == files.to_absolute_uri(
        lake.spark, lake.root
    ):
        # The input directory is the lake root, so there is nothing to copy.
        landed_snapshots = [
            snapshot_id
            for snapshot_id in landing.list_landed_snapshots(lake, *datasets)
            if snapshot in (None, snapshot_id)
        ]
    else:
        pages = tables.pages(lake.spark, data_dir, *datasets, snapshot=snapshot)
        landed_snapshots = landing.store_pages(
            lake, pages if only is None else pages.filter(only)
        )
    if (
        snapshot is not None
        and not landed_snapshots
        and tables.pages(lake.spark, data_dir, snapshot=snapshot).isEmpty()
    ):
        raise LookupError(f"The input has no snapshot {snapshot}.")
    return landed_snapshots if snapshot is None else [snapshot]


def land_raw_pages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Write each raw page to a file unchanged and return the stored files with their checksums.

    Malformed and empty pages are kept so that any downstream table can be rebuilt from the original responses.
    Pages with unsafe file names are skipped because they cannot be stored under those names.
    """
    lake = Lake.at(spark, root)
    land(lake, data_dir, snapshot=snapshot, only=landing.has_safe_name())
    return landing.checksum_stored_files(
        lake,
        tables.pages(spark, data_dir, snapshot=snapshot).filter(
            landing.has_safe_name()
        ),
    )
