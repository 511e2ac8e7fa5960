"""Command-line interface for running the daily lake pipeline, or a single job or stream on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from castlake.jobs import STREAMS, discover_jobs
from castlake.operators.snapshots import list_snapshots
from castlake.plans.lake import ingest, runs
from castlake.plans.lake.backfill import build_missing_snapshots
from castlake.plans.quality.alerts import snapshot_alerts
from castlake.session import get_session
from castlake.sources import tables
from castlake.sources.lake import Lake

RETRY_DELAY = 60

# argparse settings for command and job options, keyed by the name of the parameter that receives the value.
_OPTIONS = {
    "data_dir": {
        "help": "the input: a folder that holds <table>.parquet, or a lake's root"
    },
    "root": {"help": "the lake's root folder"},
    "snapshot": {"type": int, "help": "the epoch second at which the fetch began"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the date stamped on silver rows; by default today's, in UTC",
    },
    "retry_delay": {
        "type": float,
        "help": f"seconds before a failed task is tried again; {RETRY_DELAY} by default",
    },
    "moment": {"type": int, "help": "the epoch second as of which to read"},
    "k": {"type": int, "help": "the number of places"},
    "keep": {"type": int, "help": "the number of newest snapshots that stay live"},
    "stream": {"choices": list(STREAMS)},
    "output": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
}


def land(root: str, data_dir: str, snapshot: int | None = None) -> None:
    """Ingest the page tables of a data directory as files in the lake's landing layer."""
    print("landed", ingest.land(Lake(get_session(), root), data_dir, snapshot=snapshot))


def daily(
    root: str, snapshot: int, run_date: date, retry_delay: float = RETRY_DELAY
) -> None:
    """Build the silver, gold and chart tables for one landed snapshot."""
    runs.run_snapshot(get_session(), root, snapshot, run_date, retry_delay=retry_delay)


def resume(root: str, run_date: date, retry_delay: float = RETRY_DELAY) -> None:
    """Run the pending tasks of every landed snapshot."""
    runs.run_pending_tasks(get_session(), root, run_date, retry_delay=retry_delay)


def backfill(root: str, run_date: date) -> None:
    """Backfill landed snapshots that are missing from the silver tables."""
    for table, snapshots in build_missing_snapshots(
        Lake(get_session(), root), run_date
    ).items():
        print(f"{table}: built {snapshots}")


def status(root: str, output: str | None = None) -> None:
    """Report the completed tasks of each snapshot, newest first."""
    _write_or_show(
        runs.build_run_report(Lake(get_session(), root)).sort(
            "uploaded_at", "task", ascending=False
        ),
        output,
    )


def check(data_dir: str, snapshot: int) -> None:
    """Print a snapshot's alerts, and exit with status 1 if the snapshot is missing or any alert is critical."""
    spark = get_session()
    if snapshot not in list_snapshots(
        tables.pages(spark, data_dir), *tables.silver(spark, data_dir).values()
    ):
        raise SystemExit(f"critical: {data_dir} has no snapshot {snapshot}")
    alerts = sorted(snapshot_alerts(spark, data_dir, snapshot).collect())
    for alert in alerts:
        print(
            f"{alert.level}: {alert.subject}, {alert.measure}: {alert.affected} of {alert.out_of}"
        )
    if any(alert.level == "critical" for alert in alerts):
        raise SystemExit(1)


def follow(stream: str, root: str, data_dir: str, output: str | None = None) -> None:
    """Run a streaming job on the input files that have arrived since its last run."""
    _write_or_show(
        STREAMS[stream](get_session(), f"{root}/streams/{stream}").follow(data_dir),
        output,
    )


def run(job: str, output: str | None = None, **parameters: object) -> None:
    """Run one job on the tables in a data directory, and write or preview the result."""
    _write_or_show(discover_jobs()[job](get_session(), **parameters), output)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("castlake").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    options.pop("command")(**options)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in (land, daily, check, status, resume, backfill, follow):
        _add_subcommand(subparsers, command).set_defaults(command=command)

    job_subparsers = subparsers.add_parser("run", help=run.__doc__).add_subparsers(
        dest="job", metavar="job", required=True
    )
    for job in discover_jobs().values():
        job_parser = _add_subcommand(job_subparsers, job)
        job_parser.add_argument("--output", **_OPTIONS["output"])
        job_parser.set_defaults(command=run)
    return parser


def _add_subcommand(subparsers, func: Callable) -> argparse.ArgumentParser:
    """Register a function as a subcommand, with an option for each parameter listed in `_OPTIONS`."""
    description = inspect.getdoc(func)
    parser = subparsers.add_parser(
        func.__name__, help=description.splitlines()[0], description=description
    )
    defaults = {"run_date": datetime.now(timezone.utc).date()}
    for parameter in inspect.signature(func).parameters.values():
        if parameter.name in _OPTIONS:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty
                and parameter.name not in defaults,
                default=defaults.get(parameter.name, argparse.SUPPRESS),
                **_OPTIONS[parameter.name],
            )
    return parser
