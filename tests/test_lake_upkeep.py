"""Test snapshot repair, validation, publishing and archiving against the reference SQL of the underlying jobs."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from castlake.operators.snapshots import filter_snapshots, list_snapshots
from castlake.plans.lake import archive, checklist, gold, repairs, runs, serving
from castlake.plans.lake.backfill import import_history
from castlake.sources import tables
from castlake.sources.lake import SILVER_EVENTS
from tests.catalogue import character_row, event_row, write_tables
from tests.compare import assert_rows_equal, run_reference_sql, get_file_mtimes
from tests.messy import generate_messy_catalogue


def is_sound(page: dict) -> bool:
    try:
        page_number = int(re.fullmatch(r"[a-z]+_(\d+)\.json", page["file_name"])[1])
        body = json.loads(page["body"])
        data = body["data"]
        return (
            body["code"] == 200
            and isinstance(data["results"], list)
            and repr(data["offset"]) == str(100 * page_number)
        )
    except (KeyError, TypeError, ValueError):
        return False


def test_valid_refetched_pages_repair_only_affected_snapshots_idempotently(
    spark, lake, messy_dir, tmp_path
):
    source_tables = generate_messy_catalogue(seed=1)
    applied_counts = Counter()
    for refetched in sorted(
        filter(is_sound, source_tables["refetched_pages"]),
        key=lambda page: page["landed_at"],
        reverse=True,
    ):
        pages = source_tables[
            (
                "event_pages"
                if refetched["file_name"].startswith("events")
                else "character_pages"
            )
        ]
        matches = [
            page
            for page in pages
            if all(page[key] == refetched[key] for key in ("uploaded_at", "file_name"))
        ]
        if refetched["uploaded_at"] != 99 and not any(map(is_sound, matches)):
            pages[:] = [page for page in pages if page not in matches] + [refetched]
            applied_counts[refetched["uploaded_at"]] += 1
    repaired_dir = write_tables(tmp_path / "mended", **source_tables)

    def sum_by_snapshot(rows: list[dict], value_fn=lambda row: 1) -> Counter:
        return sum(
            (Counter({row["uploaded_at"]: value_fn(row)}) for row in rows), Counter()
        )

    events = run_reference_sql(repaired_dir, "silver_events_job").to_pylist()
    yearly_counts = run_reference_sql(
        write_tables(tmp_path / "silver", silver_events=events),
        "gold_characters_per_year",
    ).to_pylist()
    metrics = [
        *(
            sum_by_snapshot(run_reference_sql(repaired_dir, job).to_pylist())
            for job in ("pages_to_refetch", "silver_characters_job")
        ),
        sum_by_snapshot(events),
        sum_by_snapshot(events, lambda row: len(row["characters"] or [])),
        sum_by_snapshot(yearly_counts, lambda row: row["distinct_characters"]),
    ]
    refetched_counts = sum_by_snapshot(source_tables["refetched_pages"])
    expected = [
        (
            snapshot,
            refetched_counts[snapshot],
            applied_counts[snapshot],
            snapshot in applied_counts,
            *(metric[snapshot] for metric in metrics),
        )
        for snapshot in list_snapshots(tables.pages(spark, messy_dir))
    ]

    runs.daily_snapshot_run(spark, messy_dir, lake.root)
    mtimes_before = get_file_mtimes(lake.root)
    assert_rows_equal(
        repairs.apply_refetched_pages(spark, messy_dir, lake.root), expected
    )
    mtimes_after = get_file_mtimes(lake.root)
    modified_snapshots = {
        int(re.search(r"uploaded_at=(\d+)", str(path))[1])
        for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    assert modified_snapshots == set(applied_counts) != set()
    repairs.apply_refetched_pages(spark, messy_dir, lake.root)
    assert get_file_mtimes(lake.root) == mtimes_after


@pytest.mark.parametrize("place", [0, -2])
def test_checklist_counts_match_reference_sql_for_snapshot(
    spark, lake, messy_dir, tmp_path, place
):
    snapshot = list_snapshots(tables.pages(spark, messy_dir))[place]
    events_with_id = [
        row
        for row in run_reference_sql(messy_dir, "silver_events_job").to_pylist()
        if row["id"] is not None
    ]
    silver_dir = write_tables(tmp_path / "silver", silver_events=events_with_id)

    def get_expected_counts(step: str, is_flagged=None, data_dir=messy_dir) -> tuple:
        rows = [
            row
            for row in run_reference_sql(data_dir, step).to_pylist()
            if row["uploaded_at"] == snapshot
        ]
        return snapshot, step, len(rows), is_flagged and sum(map(is_flagged, rows))

    expected = [
        *map(
            get_expected_counts,
            ("land_raw_pages", "listing_page_plan", "overflow_page_plan"),
        ),
        *map(get_expected_counts, ("compact_character_records", "silver_events_job")),
        get_expected_counts("pages_to_refetch", lambda row: True),
        get_expected_counts("landing_completeness", lambda row: not row["complete"]),
        get_expected_counts("page_status_check", lambda row: row["verdict"] != "ok"),
        get_expected_counts(
            "dedup_silver_events", lambda row: row["copies"] > 1, silver_dir
        ),
        get_expected_counts(
            "event_date_validation", lambda row: row["rejected"], silver_dir
        ),
    ]
    assert_rows_equal(
        checklist.single_snapshot_checks(
            spark, messy_dir, lake.root, moment=snapshot + 5
        ),
        expected,
    )
    assert set(re.findall(r"uploaded_at=(\d+)", str(get_file_mtimes(lake.root)))) == {
        str(snapshot)
    }


def test_publishes_only_snapshots_that_pass_quality_checks(
    spark, lake, tmp_path, monkeypatch
):
    def make_characters(snapshot: int, ids, num_unnamed: int = 0) -> list[dict]:
        return [
            character_row(
                character_id,
                "" if character_id < num_unnamed else " ",
                100 - character_id,
                snapshot,
            )
            for character_id in ids
        ]

    characters = [
        *make_characters(1, [*range(100), 0, 0]),
        *make_characters(2, [*range(100), 50], num_unnamed=5),
        *make_characters(3, range(100), num_unnamed=6),
        *make_characters(4, [*range(94), *range(200, 210)]),
        *make_characters(5, range(100)),
        *make_characters(6, range(95)),
    ]
    events = [
        event_row(1, ["0", "50"], "2000-12-31", f"2001-01-0{day}", day, title="t")
        for day in (1, 2, 3, 4, 6)
    ]
    data_dir = write_tables(
        tmp_path / "in", silver_characters=characters, silver_events=events
    )
    original_build_gold = gold.build_gold

    def build_then_fail(lake, snapshots, *silver):
        original_build_gold(lake, snapshots, *silver)
        if snapshots == [6]:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(gold, "build_gold", build_then_fail)
        serving.publish_checked_gold(spark, data_dir, lake.root)
    assert [
        list_snapshots(df) for df in serving.GoldPublisher(lake).read().values()
    ] == [[2]] * 3

    assert_rows_equal(
        serving.publish_checked_gold(spark, data_dir, lake.root),
        [
            (1, False, "repeats", None, None, None, None),
            (2, True, None, 2, 2, 4, 2),
            (3, False, "unnamed", 2, 2, 4, 2),
            (4, False, "lost_ids", 2, 2, 4, 2),
            (5, False, "empty", 2, 2, 4, 2),
            (6, True, None, 6, 6, 4, 2),
        ],
    )
    mtimes_before = get_file_mtimes(lake.root)
    serving.publish_checked_gold(spark, data_dir, lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_archive_is_incremental_deduplicated_and_lossless(spark, lake, messy_dir):
    events_df = tables.silver_events(spark, messy_dir)
    import_history(lake, {"silver_events": events_df})
    event_archive = archive.SnapshotArchive(lake, SILVER_EVENTS)
    snapshots = list_snapshots(events_df)
    assert [event_archive.add_expired(retention) for retention in (9, 3, 1)] == [
        [],
        snapshots[:1],
        snapshots[1:3],
    ]

    expired_df = filter_snapshots(events_df, *snapshots[:3])
    mtimes_before = get_file_mtimes(lake.root)
    assert_rows_equal(event_archive.restore(), expired_df)
    contents_df = event_archive.contents.read_versions(
        event_archive.contents.versions()
    )
    assert_rows_equal(
        contents_df.drop("digest"),
        expired_df.drop("uploaded_at", "run_date").distinct(),
    )
    assert (
        event_archive.add_expired(1) == []
        and get_file_mtimes(lake.root) == mtimes_before
    )


def test_archive_aborts_when_digest_collisions_would_lose_rows(
    spark, lake, messy_dir, monkeypatch
):
    import_history(lake, {"silver_events": tables.silver_events(spark, messy_dir)})
    monkeypatch.setattr(
        archive, "content_digest", lambda df: col("id").cast("string").cast("binary")
    )
    with pytest.raises(RuntimeError, match="does not restore"):
        archive.SnapshotArchive(lake, SILVER_EVENTS).add_expired()
    assert archive.SnapshotArchive(lake, SILVER_EVENTS).restore().isEmpty()
