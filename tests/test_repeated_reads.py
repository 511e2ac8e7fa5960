"""Test that multi-step jobs avoid redundant scans. All pages, including malformed ones, are synthetic."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import SparkSession

from castlake.plans.fetch import health, paging
from castlake.plans.lake import casts, checklist, gold, repairs, runs, silver
from castlake.sources import tables
from tests.catalogue import (
    character_record,
    character_row,
    event_record,
    event_row,
    link,
    page,
    response,
    write_tables,
)
from tests.compare import assert_rows_equal, run_reference_sql, settings


@contextmanager
def executed_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the node descriptions of every final plan run in the `with` block."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = to_list(
            status_store.executionsList(max(status_store.executionsCount() - 1, 0), 1)
        )
        return latest[0].executionId() if latest else -1

    status_store = spark._jsparkSession.sharedState().statusStore()
    steps = []
    previous_id = get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield steps
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        steps += [
            node.desc()
            for node in to_list(status_store.planGraph(execution_id).allNodes())
        ]


def count_matching_steps(steps: list[str], pattern: str) -> int:
    return sum(bool(re.match(pattern, step)) for step in steps)


def test_repair_joins_landed_pages_once_without_shuffling_them(spark, lake, tmp_path):
    large_records = [
        character_record(1, "A", description=Random(1).randbytes(100_000).hex())
    ]
    data_dir = write_tables(
        tmp_path / "in",
        character_pages=[page("characters_0.json", large_records)],
        event_pages=[
            page(
                "events_0.json",
                [event_record(1, [link("A", 1)], "2000-01-01", "2000-01-02")],
            )
        ],
        refetched_pages=[page("characters_0.json", large_records)],
    )
    runs.daily_snapshot_run(spark, data_dir, lake.root)

    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "32kb",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf), executed_steps(spark) as steps:
        assert_rows_equal(
            repairs.apply_refetched_pages(spark, data_dir, lake.root),
            [(1, 1, 0, False, 0, 1, 1, 1, 1)],
        )

    assert count_matching_steps(steps, r"\w+Join .*file_name.*(Inner|LeftSemi)") == 1
    assert (
        count_matching_steps(steps, r"BroadcastHashJoin .*file_name.*Inner, BuildRight")
        == 1
    )
    assert count_matching_steps(steps, "FileScan .*/silver/events") == 1


def test_repair_counts_duplicate_responses_once_and_includes_members_without_ids(
    spark, tmp_path
):
    members = [link("A", 1), {"name": "no link"}, None]
    refetched = page(
        "events_0.json",
        [event_record(1, members), event_record(None, members), event_record(2, [])],
    )
    data_dir = write_tables(
        tmp_path,
        character_pages=[
            page("characters_0.json", response([character_record(1, "A")], total=100))
        ],
        event_pages=[page("events_0.json", "")],
        refetched_pages=[
            *(
                refetched,
                refetched,
                {**refetched, "body": None},
                {**refetched, "file_name": None},
            ),
            *(page("characters_0.json", []), {**refetched, "uploaded_at": None}),
        ],
    )
    assert_rows_equal(
        repairs.apply_refetched_pages(spark, data_dir), [(1, 5, 1, True, 1, 1, 3, 3, 0)]
    )


def test_gold_scans_events_once_for_both_top_character_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        silver_characters=[character_row(7, "A", 1)],
        silver_events=[event_row(1, ["7"])],
    )
    with executed_steps(spark) as steps:
        gold.gold_analysis_job(spark, data_dir, snapshot=1)
    # The second scan is for q2, which does not read character names.
    assert count_matching_steps(steps, "FileScan .*/silver_events.parquet") == 2
    assert (
        count_matching_steps(steps, "FileScan .*/silver_events.parquet.*character_name")
        == 1
    )


def test_top_character_tables_keep_nulls_and_duplicates_and_group_by_name(
    spark, lake, tmp_path
):
    duplicate_event = event_row(
        1,
        [("A", "7"), ("A", "8"), ("A", "7"), ("A", None), ("A", "007")],
        "2000-12-31",
        "2001-01-02",
    )
    events = [
        *(duplicate_event, duplicate_event),
        event_row(2, [("Undated", "7"), (None, "8")], None),
        event_row(3, [(None, "8")], "2003-01-01", "2002-12-31"),
        event_row(None, [("A", "8")], "2005-01-01", "2005-01-11"),
        *(event_row(4, None), event_row(5, [])),
    ]
    characters = [
        character_row(character_id, comics=1) for character_id in (7, 8, 8, 9, None)
    ]
    data_dir = write_tables(
        tmp_path / "in", silver_characters=characters, silver_events=events
    )

    totals_df = gold.gold_analysis_job(spark, data_dir, lake.root)

    assert_rows_equal(
        totals_df.select("character_name", "character_id", "total_event_days"),
        [
            ("A", "7", 8),
            ("Undated", "7", None),
            *[("A", "8", 14), (None, "8", -1), (None, None, None)] * 2,
        ],
    )
    assert_rows_equal(
        lake.read(gold.TOP_CHARACTER_YEARS).drop("uploaded_at"),
        [
            ("A", 2000, 1),
            ("A", 2001, 1),
            ("A", 2005, 0),
            (None, 2002, 1),
            (None, 2003, 1),
        ],
    )


def test_parsed_event_pages_are_fully_cached_before_reuse(spark, tmp_path, monkeypatch):
    def get_cached_rdd_ids() -> set[int]:
        storage_info = spark._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def attach_members_spy(*args):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newly_cached.update(get_cached_rdd_ids() - cached_before)
        return original_attach(*args)

    original_attach = silver.attach_members
    cached_before = get_cached_rdd_ids()
    newly_cached = set()
    monkeypatch.setattr(silver, "attach_members", attach_members_spy)
    data_dir = write_tables(
        tmp_path, event_pages=[page("events_0.json", [event_record(1, [link("A", 1)])])]
    )
    assert_rows_equal(
        silver.silver_events_job(spark, data_dir).select("id", "characters"),
        [(1, [("A", "1")])],
    )
    assert len(newly_cached) == 1


def test_checklist_parses_pages_once_for_all_plans_and_checks(spark, lake, tmp_path):
    wrong_offset_page = page("characters_1.json", [character_record(1, "A")])
    data_dir = write_tables(
        tmp_path / "in",
        character_pages=[
            page("characters_0.json", [character_record(1, "A")]),
            wrong_offset_page,
            page("notes.json", "?"),
        ],
        event_pages=[
            page(
                "events_0.json",
                [event_record(1, [link("A", 1)], "1969-01-01", "1969-01-02")],
            )
        ],
    )
    with executed_steps(spark) as steps:
        report_df = checklist.single_snapshot_checks(spark, data_dir, lake.root)

    # The other two scans land the raw pages and compact the full records.
    assert (
        count_matching_steps(steps, "FileScan .*/character_pages.parquet.*body:string")
        == 3
    )
    assert_rows_equal(
        report_df.filter("row_count = 0").select("step", "flagged"),
        [
            ("overflow_page_plan", None),
            ("pages_to_refetch", 0),
            ("event_date_validation", 0),
        ],
    )
    assert_rows_equal(
        lake.read(health.QUARANTINED_PAGES).select("verdict", "body"),
        [("offset_mismatch", wrong_offset_page["body"])],
    )


@pytest.fixture(scope="module")
def messy_digest(spark, messy_dir):
    return health.materialize_page_summary(tables.pages(spark, messy_dir))


@pytest.mark.parametrize(
    "job",
    [
        paging.listing_page_plan,
        paging.overflow_page_plan,
        paging.pages_to_refetch,
        paging.landing_completeness,
        health.page_status_check,
    ],
)
def test_job_returns_same_rows_from_materialized_page_summary(
    spark, messy_dir, messy_digest, job
):
    assert_rows_equal(
        job(spark, messy_dir, digest=messy_digest),
        run_reference_sql(messy_dir, job.__name__),
    )


def test_cast_members_are_not_exploded_until_source_is_selected(spark, tmp_path):
    a, b = link("A", 1), link("B", 2)
    events = [
        event_record(*args)
        for args in [(1, [a, None]), (1, [a]), (2, [a]), (3, []), (None, [b])]
    ]
    overflow = {
        1: [],
        2: [character_record(2, "B"), character_record(2, "B"), None],
        3: [character_record(1, "A")],
    }
    data_dir = write_tables(
        tmp_path,
        event_pages=[
            page("events_0.json", events),
            {**page("events_1.json", ""), "body": None},
        ],
        member_pages=[
            page(f"char_events_{event_id}_0.json", members)
            for event_id, members in overflow.items()
        ],
    )
    with executed_steps(spark) as steps:
        members_df = casts.silver_cast_members(spark, data_dir)
    assert_rows_equal(
        members_df.drop("uploaded_at"),
        [*[(1, "A", "1"), (2, "B", "2")] * 2, (1, None, None), (2, None, None)],
    )
    assert (
        count_matching_steps(steps, "FileScan .*/table-")
        == count_matching_steps(steps, "FileScan .*/table-.*members:array")
        == 2
    )
