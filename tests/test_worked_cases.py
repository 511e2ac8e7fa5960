"""Test reports against small synthetic tables with hand-computed expected results."""

from castlake.plans.fetch.freshness import stale_character_pages
from castlake.plans.history.events import event_date_revisions
from castlake.plans.history.presence import patch_lost_characters
from castlake.plans.history.standings import compute_rank_changes
from castlake.plans.lake.casts import silver_cast_members
from castlake.plans.lake.silver import silver_events_job
from castlake.plans.quality.leaders import corrected_leader_totals
from castlake.sources import tables
from tests.catalogue import (
    character_record,
    character_row,
    event_record,
    event_row,
    link,
    page,
    write_tables,
)
from tests.compare import assert_rows_equal


def test_cast_members_follow_silver_layer_rules(spark, tmp_path):
    events = [
        event_record(1, [link("Ana", 7)]),
        event_record(2, [link("Bo", 8)]),
        event_record(3, []),
    ]
    event_pages = [
        page("events_0.json", events),
        page("old_events_0.json", [event_record(4, [link("Old", 1)])]),
    ]
    member_pages = [
        page(f"char_events_{event_id}_0-retry.json", [character_record(9, "Cy")])
        for event_id in (2, 3)
    ]
    members_df = silver_cast_members(
        spark,
        write_tables(tmp_path, event_pages=event_pages, member_pages=member_pages),
    )
    assert_rows_equal(members_df, [(1, 1, "Ana", "7"), (1, 2, "Cy", "9")])


def test_cast_members_match_exploded_silver_events(spark, messy_dir):
    events_df = (
        silver_events_job(spark, messy_dir)
        .select("uploaded_at", "id", "characters")
        .distinct()
    )
    exploded_df = events_df.selectExpr(
        "uploaded_at", "id as event_id", "inline(characters)"
    )
    assert_rows_equal(silver_cast_members(spark, messy_dir), exploded_df)


def test_corrected_totals_deduplicate_characters_and_events(spark, tmp_path):
    characters = [
        character_row(1, "Ana", 9),
        character_row(1, "Ana", 8),
        character_row(2, "Bo", 5),
    ]
    events = [
        event_row(10, ["1", "1"], "2000-01-01", "2000-01-04"),
        event_row(10, [("Anna", "1")], "2000-01-01", "2000-01-06"),
        event_row(11, ["1"], "2000-02-01", "2000-01-01"),
        event_row(12, ["01", "1"], "2001-01-01", "2001-01-03"),
    ]
    totals_df = corrected_leader_totals(
        spark,
        write_tables(tmp_path, silver_characters=characters, silver_events=events),
    )
    assert_rows_equal(
        totals_df, [(1, 1, 1, "Ana", 9, 3, 1, 7), (1, 2, 2, "Bo", 5, 0, 0, 0)]
    )


def test_page_is_stale_when_earlier_snapshot_has_newer_record(spark, tmp_path):
    def build_character_page(snapshot: int, *modified_times: str) -> dict:
        records = [
            character_record(character_id, "n", modified=f"2021-03-04T{time}")
            for character_id, time in enumerate(modified_times)
        ]
        return page("characters_0.json", records, snapshot)

    pages = [
        build_character_page(1, "10:00:00+0000", "10:00:00+0000"),
        build_character_page(2, "06:00:00-0500", "10:00:00+0000"),
        build_character_page(3, "10:30:00+0000", "10:00:00+0000", "never"),
    ]
    stale_df = stale_character_pages(
        spark, write_tables(tmp_path, character_pages=pages)
    )
    assert_rows_equal(stale_df, [(3, "characters_0.json", 2, 1)])


def test_classifies_each_date_revision_kind(spark, tmp_path):
    day_ranges = [
        ("xx", "05"),
        ("01", "05"),
        ("01", "05"),
        ("01", "09"),
        ("01", "07"),
        ("02", "07"),
        ("02", "xx"),
    ]
    history = [
        event_row(1, [], f"2000-01-{start}", f"2000-01-{end}", snapshot)
        for snapshot, (start, end) in enumerate(day_ranges)
    ]
    revisions_df = event_date_revisions(
        spark, write_tables(tmp_path, silver_events=history)
    )
    expected = [
        (1, "dated"),
        (3, "extended"),
        (4, "shortened"),
        (5, "moved"),
        (6, "undated"),
    ]
    assert_rows_equal(revisions_df.select("uploaded_at", "kind"), expected)


def test_forward_fills_only_characters_that_reappear(spark, tmp_path):
    always_present_rows = [
        character_row(1, "Ana", 1, snapshot) for snapshot in (1, 2, 3, 4)
    ]
    sparse_rows = [
        character_row(2, "Bo", 5, 1),
        character_row(2, "Bob", 6, 4),
        character_row(3, "Gone", 1, 1),
    ]
    patches_df = patch_lost_characters(
        spark,
        write_tables(tmp_path, silver_characters=always_present_rows + sparse_rows),
    )
    actual_df = patches_df.select(
        "uploaded_at", "id", "name", "comics_available", "carried_from"
    )
    assert_rows_equal(actual_df, [(2, 2, "Bo", 5, 1), (3, 2, "Bo", 5, 1)])


def test_top_n_entries_and_exits_report_overall_ranks(spark, tmp_path):
    comic_counts = {1: [9, 8, 5, 5, 5], 2: [1, 8, 5, 5, 9]}
    history = [
        character_row(character_id, "n", count, snapshot)
        for snapshot in comic_counts
        for character_id, count in enumerate(comic_counts[snapshot])
    ]
    rank_changes_df = compute_rank_changes(
        tables.silver_characters(
            spark, write_tables(tmp_path, silver_characters=history)
        ),
        size=2,
    )
    assert_rows_equal(
        rank_changes_df,
        [(2, 4, 1, 5, "entered"), (2, 1, 2, 2, "same"), (2, 0, 5, 1, "left")],
    )
