"""CLI tests using a synthetic snapshot with one character and one event."""

from datetime import date

import pytest

from castlake.cli import main
from castlake.jobs import discover_jobs
from castlake.plans.lake import gold, runs
from castlake.sources.lake import SILVER_EVENTS
from tests.catalogue import character_record, event_record, link, page, write_tables
from tests.compare import assert_rows_equal, get_file_mtimes


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    data_dir = write_tables(
        tmp_path / "tables",
        character_pages=[page("characters_0.json", [character_record(7, "A", 3)])],
        event_pages=[
            page(
                "events_0.json",
                [event_record(1, [link("A", 7)], "2000-01-01", "2000-01-05")],
            )
        ],
    )
    return ["--data-dir", data_dir]


def test_resume_and_backfill_are_noops_after_daily_run(spark, lake, inputs, tmp_path):
    root_args = ["--root", lake.root]
    main(["land", *root_args, *inputs])
    main(["daily", *root_args, "--snapshot", "1", "--run-date", "2030-01-02"])
    mtimes_before = get_file_mtimes(lake.root)
    main(["resume", *root_args])
    main(["backfill", *root_args])
    main(["status", *root_args, "--output", f"{tmp_path}/status"])

    assert get_file_mtimes(lake.root) == mtimes_before
    assert_rows_equal(
        lake.read(SILVER_EVENTS).select("run_date"), [(date(2030, 1, 2),)]
    )
    assert_rows_equal(lake.read(gold.TOP_CHARACTER_YEARS), [(1, "A", 2000, 1)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/status").select("task"),
        [(task,) for task in runs.TASKS],
    )


def test_run_writes_job_output(spark, inputs, tmp_path):
    main(["run", "listing_page_plan", *inputs, "--output", f"{tmp_path}/plan"])
    output_df = spark.read.parquet(f"{tmp_path}/plan")
    assert_rows_equal(
        output_df.select("file_name"), [("characters_0.json",), ("events_0.json",)]
    )


def test_stream_resumes_from_checkpoint_in_lake(spark, lake, inputs, tmp_path):
    command = ["follow", "--stream", "silver_characters", "--root", lake.root, *inputs]
    main(command)
    main([*command, "--output", f"{tmp_path}/characters"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/characters").select("id", "name"), [(7, "A")]
    )


def test_check_fails_only_on_critical_alerts(spark, tmp_path, capsys):
    pages = [
        page("events_0.json", [], snapshot=1),
        page("events_0.json", "<html>Bad gateway</html>", snapshot=2),
    ]
    valid_pages = [page("characters_0.json", [], snapshot) for snapshot in (1, 2)]
    command = [
        "check",
        "--data-dir",
        write_tables(tmp_path, event_pages=pages, character_pages=valid_pages),
        "--snapshot",
    ]
    main([*command, "1"])
    with pytest.raises(SystemExit, match="1"):
        main([*command, "2"])
    assert capsys.readouterr().out == "critical: events, bad_pages: 1 of 1\n"
    with pytest.raises(SystemExit, match="no snapshot 3"):
        main([*command, "3"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_rejects_unsupported_job_option(inputs, capsys):
    with pytest.raises(SystemExit):
        main(["run", "record_schema_drift", *inputs, "--snapshot", "1"])
    assert "unrecognized arguments: --snapshot" in capsys.readouterr().err
