"""Test the tables written by the quality and history jobs, including their behaviour on reruns."""

from pathlib import Path

from pyspark.sql.functions import col, explode, lit

from castlake.operators.snapshots import list_snapshots
from castlake.plans.fetch import health
from castlake.plans.history import characters, years
from castlake.plans.history.events import truncated_casts
from castlake.plans.lake import records
from castlake.plans.quality import alerts, events
from castlake.sources import tables
from castlake.sources.catalogue import CHARACTERS
from tests.catalogue import event_row, write_tables
from tests.compare import (
    assert_rows_equal,
    run_reference_sql,
    get_file_mtimes,
    create_df,
)


def test_invalid_pages_are_quarantined_with_bodies(spark, lake, messy_dir):
    status_df = health.page_status_check(spark, messy_dir, lake.root)
    invalid_df = status_df.filter("verdict != 'ok'").join(
        tables.pages(spark, messy_dir), status_df.columns[:3]
    )
    assert_rows_equal(lake.read(health.QUARANTINED_PAGES), invalid_df.drop("landed_at"))


def test_union_of_accepted_and_rejected_events_equals_input(spark, lake, messy_dir):
    events_df = tables.silver_events(spark, messy_dir)
    events.event_date_validation(spark, messy_dir, lake.root)
    accepted_df = lake.read(events.ACCEPTED_EVENTS)
    rejected_df = lake.read(events.REJECTED_EVENTS)
    assert_rows_equal(
        accepted_df.select(events_df.columns).union(
            rejected_df.select(events_df.columns)
        ),
        events_df,
    )
    assert_rows_equal(
        accepted_df.select(col("start_date") <= col("end_date")).distinct(), [(True,)]
    )
    assert_rows_equal(
        rejected_df.select("problem").distinct(),
        [("malformed",), ("missing",), ("reversed",)],
    )


def test_dedup_is_idempotent_except_for_copies_column(spark, messy_dir):
    deduped_df = events.dedup_silver_events(spark, messy_dir)
    assert_rows_equal(
        events.unique_events(deduped_df), deduped_df.withColumn("copies", lit(1))
    )


def test_compaction_preserves_nested_arrays_and_writes_one_file_per_snapshot(
    spark, lake, sample_dir
):
    pages_df = tables.pages(spark, sample_dir, CHARACTERS)
    compacted_df = records.compact_pages(lake, pages_df)
    assert len(compacted_df.inputFiles()) == len(list_snapshots(pages_df))
    stories_df = (
        records.explode_resource_links(pages_df)
        .filter("kind = 'stories'")
        .select("character_id", "resource_name")
    )
    assert_rows_equal(
        compacted_df.select("id", explode("stories.items.name")).toDF(
            *stories_df.columns
        ),
        stories_df,
    )


def test_upsert_handles_replayed_and_out_of_order_snapshots(spark, lake, messy_dir):
    first, second, third, latest = list_snapshots(
        tables.silver_characters(spark, messy_dir)
    )
    for snapshot in (second, latest, first, third, second):
        current_df = characters.character_current_upsert(
            spark, messy_dir, lake.root, snapshot
        )
    assert_rows_equal(
        current_df, run_reference_sql(messy_dir, "character_current_upsert")
    )


def test_yearly_counts_resume_from_last_committed_version_only(spark, lake, messy_dir):
    events_df = tables.silver_events(spark, messy_dir)
    expired, _, stopped_at, _ = list_snapshots(events_df)
    years.YearlyEventCounts(lake).catch_up(
        events_df.filter(col("uploaded_at") <= stopped_at)
    )
    for version in (expired, stopped_at):
        Path(lake.root, f"history/character_years/counts/v{version}/_SUCCESS").unlink()

    counts_df = years.incremental_character_years(spark, messy_dir, lake.root)

    assert_rows_equal(
        counts_df, run_reference_sql(messy_dir, "incremental_character_years")
    )
    mtimes_before = get_file_mtimes(lake.root)
    years.incremental_character_years(spark, messy_dir, lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_yearly_counts_do_not_read_revisions_before_last_compaction(
    spark, lake, messy_dir
):
    events_df = tables.silver_events(spark, messy_dir)
    counts = years.YearlyEventCounts(lake, compact_every=2)
    counts.catch_up(
        events_df.filter(col("uploaded_at") <= list_snapshots(events_df)[1])
    )
    for old_file in Path(lake.root, "history/character_years/revisions").rglob(
        "*.parquet"
    ):
        old_file.write_text("made unreadable for the test")
    counts.catch_up(events_df)
    assert_rows_equal(
        counts.read(), run_reference_sql(messy_dir, "incremental_character_years")
    )


def test_cast_is_flagged_truncated_only_at_inline_limit_with_larger_version(
    spark, tmp_path
):
    def make_cast(size: int) -> list[str]:
        return [str(member) for member in range(size)]

    cast_versions = {
        1: [make_cast(30), make_cast(20) * 2, make_cast(30)],
        2: [make_cast(20), make_cast(20), None],
        3: [make_cast(21), make_cast(19), make_cast(25)],
        4: [make_cast(20), make_cast(20), make_cast(21)],
        5: [make_cast(47), [*make_cast(19), "0"], None],
        6: [make_cast(20), make_cast(47), make_cast(47)],
    }
    history = [
        event_row(event_id, members, snapshot=snapshot)
        for event_id, versions in cast_versions.items()
        for snapshot, members in enumerate(versions, start=1)
    ]
    expected = [(2, 1, 30, 3, "dip"), (2, 5, 47, 1, "drop"), (1, 6, 47, 3, "jump")]
    assert_rows_equal(
        truncated_casts(spark, write_tables(tmp_path, silver_events=history)), expected
    )


def test_alert_fires_only_above_threshold(spark):
    metrics = [("bad_pages", affected, 100) for affected in (2, 3, 10, 11, None)] + [
        ("unwatched", 100, 100)
    ]
    alerts_df = alerts.evaluate_alerts(
        create_df(spark, "measure string, affected bigint, out_of bigint", metrics)
    )
    assert_rows_equal(
        alerts_df.select("affected", "level"),
        [(3, "warning"), (10, "warning"), (11, "critical")],
    )
