"""Test that jobs read the same rows from single files, snapshot-partitioned directories and a lake."""

import pytest
from pyspark.errors import AnalysisException

from castlake.jobs import STREAMS, discover_jobs
from castlake.plans.lake.backfill import import_history
from castlake.plans.lake.ingest import land
from castlake.plans.lake.silver import silver_characters_job
from castlake.sources import tables
from castlake.sources.lake import Lake
from tests.catalogue import SCHEMAS, character_record, page, write_tables
from tests.compare import assert_rows_equal, run_reference_sql, get_file_mtimes


@pytest.fixture(scope="module")
def lake_dir(spark, sample_dir, tmp_path_factory) -> str:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    land(lake, sample_dir)
    import_history(lake, tables.silver(spark, sample_dir))
    return lake.root


@pytest.fixture(scope="module")
def partitioned_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("partitioned")
    for table in SCHEMAS:
        df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        df.write.partitionBy("uploaded_at").parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module", params=["lake_dir", "partitioned_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", ["unknown_members"])
def test_batch_jobs_read_any_layout(spark, sample_dir, folder, name):
    assert_rows_equal(
        discover_jobs()[name](spark, folder), run_reference_sql(sample_dir, name)
    )


@pytest.mark.parametrize("name", ["event_casts", "characters_per_year"])
def test_streaming_jobs_read_any_layout(spark, sample_dir, folder, name):
    assert_rows_equal(
        STREAMS[name](spark).follow(folder),
        run_reference_sql(sample_dir, f"stream_{name}"),
    )


def test_stream_picks_up_dataset_ingested_after_first_run(spark, lake, tmp_path):
    job = STREAMS["latest_characters"](spark)
    land(
        lake,
        write_tables(
            tmp_path / "first", character_pages=[page("characters_0.json", [{"id": 7}])]
        ),
    )
    job.follow(lake.root)
    land(
        lake,
        write_tables(
            tmp_path / "second",
            member_pages=[page("char_events_1_0.json", [{"id": 8}], snapshot=2)],
        ),
    )
    assert_rows_equal(
        job.follow(lake.root).select("id", "uploaded_at"), [(7, 1), (8, 2)]
    )


def test_pages_are_not_reingested_when_source_is_target_lake(spark, lake, tmp_path):
    land(
        lake,
        write_tables(
            tmp_path,
            character_pages=[page("characters_0.json", [character_record(7, "A")])],
        ),
    )
    mtimes_before = get_file_mtimes(lake.root)
    assert_rows_equal(
        silver_characters_job(spark, f"{lake.root}/", lake.root).select("id"), [(7,)]
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()


def test_unrecognized_directory_layout_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="silver_events.parquet"):
        tables.silver_events(spark, str(tmp_path))
