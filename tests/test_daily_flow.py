"""End-to-end tests from raw pages to dashboard tables, using a synthetic snapshot small enough to verify by hand."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from castlake.plans.lake import backfill, dashboard, gold, runs, silver
from castlake.plans.lake.ingest import land
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake
from castlake.sources.ledger import Ledger
from tests.catalogue import (
    RUN_DATE,
    character_record,
    character_row,
    event_record,
    event_row,
    link,
    page,
    write_tables,
)
from tests.compare import assert_rows_equal, get_file_mtimes, rows

A = link("A", 101)
B = link("B", 102)
C = link("C", 103)
CHARACTERS = [
    character_record(*values)
    for values in [(101, "A", 50), (102, "B", 40), (103, "C", 40), (104, "D", 30)]
]
EVENTS = [
    event_record(1, [B, A], "1990-03-01 00:00:00", "1992-01-15 00:00:00"),
    event_record(2, [A], "1991-06-01 00:00:00", "1991-06-30 00:00:00", available=21),
    event_record(3, [A]),
    event_record(4, [], "2000-01-01 00:00:00", "2000-01-02 00:00:00"),
    event_record(
        5, [C, link("X", "none")], "1995-05-01 00:00:00", "1994-05-01 00:00:00"
    ),
]
PAGES = {
    "character_pages": {
        "characters_0.json": CHARACTERS,
        "characters_1.json": "<html>Bad gateway</html>",
    },
    "event_pages": {"events_0.json": EVENTS},
    "member_pages": {
        "char_events_2_0.json": CHARACTERS[:2],
        "char_events_2_1.json": CHARACTERS[2:3],
        "char_events_4_0.json": CHARACTERS[2:3],
    },
}
GOLD_TABLES = [
    gold.TOP_CHARACTER_TOTALS,
    gold.CHARACTERS_PER_YEAR,
    gold.TOP_CHARACTER_YEARS,
]
OUTPUT_TABLES = [
    SILVER_CHARACTERS,
    SILVER_EVENTS,
    *GOLD_TABLES,
    *dashboard.CHART_TABLES.values(),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lake:
    """Return a lake with identical pages ingested as snapshots 1 and 2, and only snapshot 1 processed."""
    base_dir = tmp_path_factory.mktemp("flow")
    pages = {
        table: [
            page(name, body, snapshot)
            for name, body in bodies.items()
            for snapshot in (1, 2)
        ]
        for table, bodies in PAGES.items()
    }
    lake = Lake(spark, str(base_dir / "lake"))
    land(lake, write_tables(base_dir, **pages))
    runs.run_snapshot(spark, lake.root, 1, RUN_DATE)
    return lake


@pytest.fixture
def copy(built, lake) -> Lake:
    shutil.copytree(built.root, lake.root)
    return lake


def get_snapshot_files(lake: Lake, snapshot: int) -> dict[Path, int]:
    return {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if f"uploaded_at={snapshot}" in path.parts
    }


def assert_same_outputs(lake: Lake, tables=OUTPUT_TABLES) -> None:
    for table in tables:
        assert_rows_equal(
            *(lake.read(table, [snapshot]).drop("uploaded_at") for snapshot in (1, 2))
        )


def test_overflow_pages_replace_inline_members_unless_list_is_empty(built):
    a, b, c = ("A", "101"), ("B", "102"), ("C", "103")
    expected = [(1, [a, b]), (2, [a, b, c]), (3, [a]), (4, None), (5, [c, ("X", "")])]
    assert_rows_equal(built.read(SILVER_EVENTS).select("id", "characters"), expected)


def test_top_character_totals_keep_negative_days_and_characters_without_events(built):
    totals_df = built.read(gold.TOP_CHARACTER_TOTALS).select(
        "character_id", "comics_available", "total_event_days"
    )
    assert_rows_equal(
        totals_df,
        [("101", 50, 714), ("102", 40, 714), ("103", 40, -336), (None, 30, None)],
    )


def test_yearly_tables_are_written_sorted(built):
    def read_rows(table) -> list[tuple]:
        return rows(pq.read_table(built.path(table, 1), partitioning=None))

    assert read_rows(gold.CHARACTERS_PER_YEAR) == [
        (1990, 2),
        (1991, 3),
        (1992, 2),
        (1994, 2),
        (1995, 2),
    ]
    assert read_rows(gold.TOP_CHARACTER_YEARS) == [
        *(
            (name, year, event_count)
            for name in "AB"
            for year, event_count in [(1990, 1), (1991, 2), (1992, 1)]
        ),
        *(("C", year, 1) for year in (1991, 1994, 1995)),
    ]


def test_top_characters_break_ties_by_lowest_id(built):
    assert_rows_equal(
        gold.get_top_characters(built.read(SILVER_CHARACTERS), k=2).select(
            "place", "id"
        ),
        [(1, 101), (2, 102)],
    )


def test_heatmap_counts_each_event_once_per_year(built):
    heatmap_df = built.read(dashboard.CHART_TABLES["heatmap"]).select(
        "character_name", "event_year", "value"
    )
    assert_rows_equal(heatmap_df, [("A", 1990, 4), ("B", 1990, 4), ("C", 1990, 3)])


def test_rerun_overwrites_only_target_snapshot(spark, copy):
    mtimes_before = get_snapshot_files(copy, 1)
    runs.run_snapshot(spark, copy.root, 2, date(2020, 1, 1))
    runs.run_snapshot(spark, copy.root, 2, RUN_DATE)
    assert get_snapshot_files(copy, 1) == mtimes_before
    assert_same_outputs(copy)


def test_missing_snapshot_raises(spark, built):
    with pytest.raises(FileNotFoundError, match="snapshot 3"):
        runs.run_snapshot(spark, built.root, 3, RUN_DATE)


@pytest.mark.parametrize("job", [silver.silver_events_job, gold.gold_analysis_job])
def test_job_writes_nothing_for_unknown_snapshot(spark, copy, job):
    mtimes_before = get_file_mtimes(copy.root)
    with pytest.raises(LookupError, match="snapshot 3"):
        job(spark, copy.root, copy.root, snapshot=3)
    assert get_file_mtimes(copy.root) == mtimes_before


def test_failed_task_is_retried(spark, copy):
    tasks = {name: Mock() for name in runs.TASKS} | {
        "gold": Mock(side_effect=[OSError, None])
    }
    runs.run_snapshot(spark, copy.root, 2, RUN_DATE, tasks)
    assert [task.call_count for task in tasks.values()] == [1, 1, 2, 1]


def test_exhausted_retries_skip_downstream_tasks(spark, copy):
    tasks = {name: Mock() for name in runs.TASKS} | {
        "silver_events": Mock(side_effect=OSError)
    }
    with pytest.raises(OSError):
        runs.run_snapshot(spark, copy.root, 1, RUN_DATE, tasks)
    assert [task.call_count for task in tasks.values()] == [1, 2, 0, 0]
    assert Ledger(copy, 1).finished() == {"silver_characters": 2}


def test_resume_overwrites_partial_output_and_preserves_completed_output(spark, copy):
    def write_partial_output(lake: Lake, snapshot: int, _run_date: date) -> None:
        lake.write(
            SILVER_EVENTS, snapshot, lake.read(SILVER_EVENTS, [1]).filter("id < 3")
        )
        raise runs.RunStopped

    with pytest.raises(runs.RunStopped):
        runs.run_snapshot(
            spark,
            copy.root,
            2,
            RUN_DATE,
            {**runs.TASKS, "silver_events": write_partial_output},
        )
    completed_mtimes = get_snapshot_files(copy, 1) | get_file_mtimes(
        copy.path(SILVER_CHARACTERS, 2)
    )

    runs.run_pending_tasks(spark, copy.root, RUN_DATE)

    assert completed_mtimes.items() <= get_file_mtimes(copy.root).items()
    assert Ledger(copy, 2).finished() == {
        "silver_characters": 1,
        "silver_events": 2,
        "gold": 2,
        "dashboard": 2,
    }
    assert_same_outputs(copy)


def test_backfill_builds_only_missing_partitions(copy):
    silver.build_characters(copy, 2, RUN_DATE)
    mtimes_before = get_file_mtimes(copy.root)
    assert backfill.build_missing_snapshots(copy, RUN_DATE) == {
        "silver_characters": [],
        "silver_events": [2],
    }
    assert backfill.build_missing_snapshots(copy, RUN_DATE) == {
        "silver_characters": [],
        "silver_events": [],
    }
    assert mtimes_before.items() <= get_file_mtimes(copy.root).items()
    assert_same_outputs(copy, [SILVER_CHARACTERS, SILVER_EVENTS])


def test_snapshot_without_characters_has_no_top_characters(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path,
        silver_characters=[character_row(7, "A", 1, snapshot=1)],
        silver_events=[event_row(1, ["7"], snapshot=snapshot) for snapshot in (1, 2)],
    )
    assert_rows_equal(
        gold.gold_analysis_job(spark, data_dir, lake.root, snapshot=2), []
    )
    assert_rows_equal(lake.read(gold.TOP_CHARACTER_YEARS, [2]), [])
    assert_rows_equal(lake.read(gold.CHARACTERS_PER_YEAR), [(2, 2000, 1)])
