"""Reference SQL definitions, in the DuckDB dialect, used to validate the Spark jobs.

Each job is defined in sql/<job>.sql next to its module and references the input tables by name.
A {{name}} placeholder expands to the common table expressions (CTEs) in sql/_name.sql.
Result timestamps are timezone-naive and in UTC.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return [name for name in _load_sql_files() if not name.startswith("_")]


def statement(job_name: str) -> str:
    """Return a job's SQL statement with all includes expanded."""
    return expand_includes(_load_sql_files()[job_name])


def expand_includes(template: str) -> str:
    """Recursively replace {{name}} placeholders with the shared CTEs they reference."""
    return _INCLUDE_PATTERN.sub(
        lambda match: expand_includes(_load_sql_files()[f"_{match[1]}"]), template
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
