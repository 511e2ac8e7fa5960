"""Test that streaming jobs match the batch results regardless of arrival order, batching and restarts."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from castlake.jobs import STREAMS
from castlake.streaming.events import EventCasts
from castlake.streaming.monitors import LandingBursts
from tests.catalogue import SCHEMAS, character_record, event_record, link, page
from tests.compare import assert_rows_equal, run_reference_sql


def write_input_files(input_dir: Path, **rows: list[dict]) -> str:
    """Add one Parquet file to each input table's directory."""
    for table, schema in SCHEMAS.items():
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows.get(table, []), schema), table_dir / file_name
        )
    return str(input_dir)


def simulate_crash_before_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash after the write but before the commit."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "progress/commits" / file_name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, tmp_path, messy_dir, name
):
    rows_by_table = {
        table: pq.read_table(f"{messy_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    for rows in rows_by_table.values():
        Random(4).shuffle(rows)

    for batch_id in range(3):
        input_dir = write_input_files(
            tmp_path / "inbox",
            **{table: rows[batch_id::3] for table, rows in rows_by_table.items()},
        )
        result_df = STREAMS[name](spark, str(tmp_path / "job")).follow(input_dir)
        if batch_id == 1:
            simulate_crash_before_commit(tmp_path / "job", batch_id)

    assert_rows_equal(result_df, run_reference_sql(messy_dir, f"stream_{name}"))


def test_overflow_members_replace_inline_members_in_any_arrival_order(spark, tmp_path):
    job = EventCasts(spark)
    listing_page = page(
        "events_0.json",
        [event_record(1, [link("A", 7)]), event_record(2, [link("A", 7)])],
    )
    early_page, late_page = (
        page(f"char_events_{event_id}_0.json", [character_record(8, "B")])
        for event_id in (1, 2)
    )

    assert_rows_equal(
        job.follow(write_input_files(tmp_path, member_pages=[early_page])), []
    )
    job.follow(write_input_files(tmp_path, event_pages=[listing_page]))
    assert_rows_equal(job.members(), [(1, 1, "B", "8"), (1, 2, "A", "7")])
    job.follow(write_input_files(tmp_path, member_pages=[late_page]))
    assert_rows_equal(job.members(), [(1, 1, "B", "8"), (1, 2, "B", "8")])


@pytest.mark.parametrize("horizon, sizes", [(None, [3, 1]), ("1 hour", [1, 1, 1])])
def test_late_page_merges_bursts_unless_older_than_watermark(
    spark, tmp_path, horizon, sizes
):
    def make_pages(*delays: int) -> list[dict]:
        return [page(f"events_{delay}.json", "{}", delay=delay) for delay in delays]

    job = LandingBursts(spark, horizon=horizon)
    job.follow(write_input_files(tmp_path, event_pages=make_pages(0, 600, 86_400)))
    bursts_df = job.follow(write_input_files(tmp_path, event_pages=make_pages(300)))
    assert_rows_equal(bursts_df.select("pages"), [(size,) for size in sizes])
