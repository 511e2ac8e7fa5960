"""Test the guarantees of the lake, ledger and versioned tables under retried or interrupted writes."""

import hashlib
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from castlake.plans.lake.ingest import land_raw_pages
from castlake.sources import landing, scratch, tables
from castlake.sources.catalogue import EVENTS
from castlake.sources.lake import Table
from castlake.sources.ledger import Ledger
from castlake.sources.versioned import UpsertTable, VersionedTable
from tests.catalogue import page, write_tables
from tests.compare import assert_rows_equal, failing, create_df

NUMBERS_TABLE = Table("silver/numbers", "uploaded_at bigint, number int")


def test_pages_land_byte_for_byte_and_are_overwritten_on_rerun(spark, tmp_path):
    # Synthetic bodies, intentionally malformed.
    bodies = {
        "characters_0.json": "",
        "characters_1.json": '{\r\n"a": "é\U0001f600"\n',
        "retry.json": "<html>\x00",
    }
    unsafe_pages = [
        page(name, "x")
        for name in ("../outside.json", "two words.json", "page.json\n", "page.txt")
    ]
    root = tmp_path / "a lake"
    land_raw_pages(
        spark,
        write_tables(
            tmp_path / "old", character_pages=[page("retry.json", "old " * 9)]
        ),
        str(root),
    )
    data_dir = write_tables(
        tmp_path / "new",
        character_pages=[*map(page, bodies, bodies.values()), *unsafe_pages],
    )

    manifest_df = land_raw_pages(spark, data_dir, str(root))

    landed_files = {
        path: path.read_bytes() for path in root.rglob("*") if path.is_file()
    }
    assert landed_files == {
        root / "landing/characters/uploaded_at=1" / name: body.encode()
        for name, body in bodies.items()
    }
    checksums = [
        (path.name, len(content), hashlib.sha256(content).hexdigest())
        for path, content in landed_files.items()
    ]
    assert_rows_equal(
        manifest_df, [("characters", 1, *checksum) for checksum in checksums]
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_land_each_page_exactly_once(spark, lake, tmp_path):
    event_pages = [page(f"events_{i}.json", [{"id": i}]) for i in range(3)]
    pages_df = tables.pages(
        spark, write_tables(tmp_path, event_pages=event_pages), EVENTS
    )
    assert landing.store_pages(lake, fail_first_task_attempt(pages_df)) == [1]
    assert_rows_equal(
        landing.read_pages(lake, EVENTS).drop("landed_at"),
        pages_df.drop("landed_at", "dataset"),
    )


def test_task_retries_do_not_double_count_scratch_table_rows(spark):
    scratch_df, metrics = scratch.materialize_with_metrics(
        fail_first_task_attempt(spark.range(10, numPartitions=2)), rows=count("*")
    )
    assert metrics == {"rows": 10}
    assert_rows_equal(scratch_df, spark.range(10))


def test_failed_or_killed_write_does_not_commit_snapshot(spark, lake):
    df = create_df(spark, "number int", [(7,)])
    lake.write(NUMBERS_TABLE, 1, df)
    lake.write(NUMBERS_TABLE, 2, df.filter("false"))
    with failing(df) as failing_df:
        lake.write(NUMBERS_TABLE, 3, failing_df)
    Path(lake.path(NUMBERS_TABLE, 4), "_temporary").mkdir(parents=True)

    assert lake.snapshots(NUMBERS_TABLE) == [1, 2]
    assert_rows_equal(lake.read(NUMBERS_TABLE), [(1, 7)])
    with pytest.raises(FileNotFoundError):
        lake.read(NUMBERS_TABLE, [3])


def test_filtered_overwrite_clears_only_source_snapshots(spark, lake):
    lake.write_snapshots(
        NUMBERS_TABLE,
        create_df(spark, NUMBERS_TABLE.schema, [(1, 10), (2, 20), (3, 30)]),
    )
    source_df = create_df(spark, NUMBERS_TABLE.schema, [(2, -1), (3, 31)])
    lake.write_snapshots(
        NUMBERS_TABLE, source_df.filter("number > 0"), derived_from=source_df
    )
    assert_rows_equal(lake.read(NUMBERS_TABLE), [(1, 10), (3, 31)])


def test_new_attempt_resets_finished_tasks(lake):
    ledger = Ledger(lake, 1)
    first_attempt = ledger.begin_attempt(["silver", "gold"])
    ledger.mark_finished("silver", first_attempt)
    ledger.mark_finished("gold", first_attempt)
    assert ledger.finished() == {"silver": 1, "gold": 1}

    ledger.begin_attempt(["silver", "gold"])
    ledger.mark_finished("silver", ledger.begin_attempt(["silver", "gold"]))
    assert ledger.finished() == {"silver": 3}


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "number int")
    table.commit(create_df(spark, "number int", [(1,)]))
    update_df = create_df(spark, "number int", [(2,)])
    with failing(update_df) as failing_df:
        table.commit(failing_df)
    assert_rows_equal(table.read(), [(1,)])

    table.commit(update_df)
    assert table.versions() == [0, 1]
    assert_rows_equal(table.read(), [(2,)])


def test_upserts_are_idempotent_across_compactions_and_replays(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), "key int, total bigint")
    table = UpsertTable(
        log,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_df(spark, log.schema, [(batch_id % 2, 10**batch_id)]), batch_id
        )
    assert_rows_equal(table.read(), [(0, 101), (1, 1010)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_df.inputFiles()
    )
    assert_rows_equal(scratch_df, [(0,), (1,), (2,)])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)


def test_release_deletes_scratch_table_only_for_original_dataframe(spark):
    scratch_df = scratch.materialize(spark.range(3))
    table_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    scratch.release(scratch_df.select("id"), spark.read.parquet(str(table_dir)))
    assert scratch_df.count() == 3
    scratch.release(scratch_df, scratch_df)
    assert not table_dir.exists()
