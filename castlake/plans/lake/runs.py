"""Orchestrate the silver, gold and chart table builds for a landed snapshot.

Tasks are idempotent: each overwrites its own snapshot partitions. A task is recorded in the
ledger only after all its output is written, and downstream tasks wait for that record.
Partial output from an interrupted run is therefore overwritten before anything reads it.
"""

import logging
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from castlake.plans.lake import dashboard, gold, silver
from castlake.plans.lake.ingest import land
from castlake.plans.lake.silver import DEFAULT_RUN_DATE
from castlake.session import run_concurrently
from castlake.sources import landing
from castlake.sources.lake import SILVER_CHARACTERS, SILVER_EVENTS, Lake
from castlake.sources.ledger import Ledger

logger = logging.getLogger(__name__)

Task = Callable[[Lake, int, date], None]


class RunStopped(BaseException):
    """Raised to abort a run deliberately. Like KeyboardInterrupt, it is not a task failure and is not retried."""


def _run_gold_task(lake: Lake, snapshot: int, _run_date: date) -> None:
    gold.build_gold(
        lake,
        [snapshot],
        lake.read(SILVER_CHARACTERS, [snapshot]),
        lake.read(SILVER_EVENTS, [snapshot]),
    )


def _run_dashboard_task(lake: Lake, snapshot: int, _run_date: date) -> None:
    dashboard.build_charts(lake, [snapshot])


TASKS: Mapping[str, Task] = {
    "silver_characters": silver.build_characters,
    "silver_events": silver.build_events,
    "gold": _run_gold_task,
    "dashboard": _run_dashboard_task,
}

# Tasks within a stage run concurrently, after the previous stage has succeeded.
_TASK_STAGES = (("silver_characters", "silver_events"), ("gold",), ("dashboard",))


def run_snapshot(
    spark: SparkSession,
    root: str,
    snapshot: int,
    run_date: date,
    tasks: Mapping[str, Task] = TASKS,
    retry_delay: float = 0,
) -> None:
    """Build or rebuild all tables derived from one landed snapshot. This is the daily entry point.

    A failed task is retried once after `retry_delay` seconds.
    """
    lake = Lake(spark, root)
    if snapshot not in landing.list_landed_snapshots(lake):
        raise FileNotFoundError(
            f"No pages have landed for snapshot {snapshot} under {root}"
        )
    _run_tasks(Ledger(lake, snapshot), run_date, tasks, retry_delay)


def run_pending_tasks(
    spark: SparkSession,
    root: str,
    run_date: date,
    tasks: Mapping[str, Task] = TASKS,
    retry_delay: float = 0,
) -> None:
    """Run the unfinished tasks of every landed snapshot."""
    lake = Lake(spark, root)

    def resume_snapshot(snapshot: int) -> None:
        ledger = Ledger(lake, snapshot)
        finished_tasks = ledger.finished()
        _run_tasks(
            ledger,
            run_date,
            {name: task for name, task in tasks.items() if name not in finished_tasks},
            retry_delay,
        )

    run_concurrently(spark, resume_snapshot, landing.list_landed_snapshots(lake))


def build_run_report(lake: Lake) -> DataFrame:
    """Return one row per finished task with its `attempt` and, for silver tasks, the output row count."""
    finished_tasks = [
        (ledger.snapshot, task, attempt)
        for ledger in Ledger.all_in(lake)
        for task, attempt in ledger.finished().items()
    ]
    report = lake.spark.createDataFrame(
        finished_tasks, "uploaded_at bigint, task string, attempt int"
    )
    output_tables = {
        "silver_characters": SILVER_CHARACTERS,
        "silver_events": SILVER_EVENTS,
    }
    output_dfs = (
        lake.read(table).select("uploaded_at", lit(task).alias("task"))
        for task, table in output_tables.items()
    )
    row_counts = (
        reduce(DataFrame.union, output_dfs).groupBy("uploaded_at", "task").count()
    )
    silver_rows = when(col("task").isin(*output_tables), zeroifnull("count"))
    return report.join(row_counts, ["uploaded_at", "task"], "left").select(
        *report.columns, silver_rows.alias("silver_rows")
    )


def _run_tasks(
    ledger: Ledger, run_date: date, tasks: Mapping[str, Task], retry_delay: float
) -> None:
    lake, snapshot = ledger.lake, ledger.snapshot
    stages = [[name for name in stage if name in tasks] for stage in _TASK_STAGES]
    attempt = ledger.begin_attempt([name for stage in stages for name in stage])

    def run_task(name: str) -> None:
        label = f"{name} of snapshot {snapshot}"
        start_time = time.monotonic()
        _retry_once(partial(tasks[name], lake, snapshot, run_date), label, retry_delay)
        ledger.mark_finished(name, attempt)
        logger.info("Finished %s in %.1f s.", label, time.monotonic() - start_time)

    for stage in stages:
        run_concurrently(lake.spark, run_task, stage)


def _retry_once(func: Callable[[], None], label: str, delay: float) -> None:
    try:
        func()
    except Exception:
        logger.warning(
            "Task %s failed; trying once more in %g s.", label, delay, exc_info=True
        )
        time.sleep(delay)
        func()


def daily_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest the pages, build each snapshot's silver, gold and chart tables, and return the stored q3."""
    lake = Lake.at(spark, root)
    snapshots = land(lake, data_dir, snapshot=snapshot)
    run_concurrently(
        spark, partial(run_snapshot, spark, lake.root, run_date=run_date), snapshots
    )
    return lake.read(gold.TOP_CHARACTER_YEARS, snapshots)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate crash recovery in a scratch lake and report which attempt finished each task.

    The first attempt is aborted after the latest snapshot's silver events are written but before
    the task is recorded in the ledger. The second attempt resumes from persisted state only.
    """
    lake = Lake.at(spark, None)
    latest_snapshot = max(land(lake, data_dir), default=None)

    def build_events_then_abort(lake: Lake, snapshot: int, run_date: date) -> None:
        silver.build_events(lake, snapshot, run_date)
        if snapshot == latest_snapshot:
            raise RunStopped

    with suppress(RunStopped):
        run_pending_tasks(
            spark,
            lake.root,
            run_date,
            {**TASKS, "silver_events": build_events_then_abort},
        )
    run_pending_tasks(spark, lake.root, run_date)
    return build_run_report(lake)
