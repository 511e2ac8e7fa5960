"""Test the validation checks on landed pages. All response bodies, including malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest

from castlake.cli import main
from castlake.jobs import discover_jobs
from castlake.operators.snapshots import filter_snapshots, list_snapshots
from castlake.plans.fetch import health
from castlake.plans.lake import ingest, silver
from castlake.sources.lake import Lake
from tests.catalogue import character_record, page, response, write_tables
from tests.compare import assert_rows_equal, run_reference_sql, get_file_mtimes

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def landed(spark, messy_dir, tmp_path_factory) -> str:
    lake = Lake(spark, str(tmp_path_factory.mktemp("landed")))
    ingest.land(lake, messy_dir)
    return lake.root


@pytest.mark.parametrize(
    "name",
    [
        "page_status_check",
        "pages_to_refetch",
        "landing_completeness",
        "record_schema_drift",
    ],
)
def test_checks_on_lake_match_checks_on_page_tables(spark, messy_dir, landed, name):
    assert_rows_equal(JOBS[name](spark, landed), run_reference_sql(messy_dir, name))


def test_unsafe_file_names_land_inside_partition_and_reach_silver(
    spark, lake, tmp_path
):
    file_names = [
        f"characters_{infix}.json"
        for infix in ("/../../up", "a:b*{c}\n", "é" * 300, "%41", "A")
    ]
    pages = [
        page(name, [character_record(i, "n")]) for i, name in enumerate(file_names)
    ]
    pages += [page(name, "") for name in ("", "..", "_hidden.json")]
    silver_df = silver.silver_characters_job(
        spark, write_tables(tmp_path / "in", character_pages=pages), lake.root
    )
    assert_rows_equal(silver_df.select("id"), [(i,) for i in range(5)])
    assert len(
        list(Path(lake.root, "landing/characters/uploaded_at=1").iterdir())
    ) == len(pages)


def test_oversized_description_does_not_drop_records(spark, tmp_path):
    records = [
        character_record(1, "long", description="x" * 21_000_000),
        character_record(2, "short", description="y"),
    ]
    data_dir = write_tables(
        tmp_path, character_pages=[page("characters_0.json", records)]
    )
    silver_df = silver.silver_characters_job(spark, data_dir)
    assert_rows_equal(
        silver_df.selectExpr("id", "length(description)"), [(1, 21_000_000), (2, 1)]
    )


def test_status_check_rejects_trailing_text_and_parses_code_as_number(spark, tmp_path):
    valid_body = json.dumps(response([]))
    bodies = [
        valid_body + '],"x":[1',
        valid_body + '],"closed":true} junk',
        valid_body.replace("200", "2e2"),
    ]
    pages = [
        page("events_0.json", body, snapshot) for snapshot, body in enumerate(bodies)
    ]
    status_df = health.page_status_check(
        spark, write_tables(tmp_path, event_pages=pages)
    )
    assert_rows_equal(
        status_df.select("uploaded_at", "verdict"),
        [(0, "unreadable"), (1, "unreadable"), (2, "ok")],
    )


def test_duplicate_nested_key_does_not_drop_fields(spark, tmp_path):
    body = '{"data": {"results": [{"id": 1, "thumbnail": {"path": "a", "path": "b"}}]}}'
    drift_df = health.record_schema_drift(
        spark, write_tables(tmp_path, event_pages=[page("events_0.json", body)])
    )
    assert_rows_equal(
        drift_df.select("field", "json_type", "records"),
        [("id", "number", 1), ("thumbnail", "object", 1)],
    )


def test_incomplete_fetch_fails_check_command(spark, tmp_path, capsys):
    first_of_ten = page(
        "characters_0.json", response([character_record(1, "a")], total=950)
    )
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "check",
                "--data-dir",
                write_tables(tmp_path, character_pages=[first_of_ten]),
                "--snapshot",
                "1",
            ]
        )
    assert capsys.readouterr().out.splitlines() == [
        "critical: characters, missing_pages: 9 of 10",
        "critical: events, absent_dataset: 1 of 1",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "land_raw_pages",
        "page_status_check",
        "compact_character_records",
        "silver_cast_members",
        "dedup_silver_events",
        "event_date_validation",
    ],
)
def test_single_snapshot_run_leaves_other_partitions_unchanged(
    spark, lake, messy_dir, name
):
    full_run_df = JOBS[name](spark, messy_dir, lake.root)
    snapshot = list_snapshots(full_run_df)[-2]
    expected = filter_snapshots(full_run_df, snapshot).toArrow()
    mtimes_before = get_file_mtimes(lake.root)

    assert_rows_equal(JOBS[name](spark, messy_dir, lake.root, snapshot), expected)

    changed_paths = [
        path
        for path, _ in mtimes_before.items() ^ get_file_mtimes(lake.root).items()
        if "_SUCCESS" not in path.name
    ]
    assert changed_paths and all(
        f"uploaded_at={snapshot}" in path.parts for path in changed_paths
    )
