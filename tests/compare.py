"""Helpers for comparing Spark output with independently computed reference results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.types import StructType

from castlake import sql
from tests.catalogue import SCHEMAS


def query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the input tables in DuckDB, expanding any shared CTE includes."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql.expand_includes(statement)).to_arrow_table()


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Return a job's expected result by running its reference SQL."""
    return query(data_dir, sql.statement(job_name))


def load_current_casts(data_dir: str) -> dict[int, set[str]]:
    """Return the member ids of each current event that has at least one member."""
    cast_lists = query(
        data_dir,
        "WITH {{current}} SELECT event_id, list(character_id) FROM casts GROUP BY ALL",
    )
    return {event_id: set(members) for event_id, members in rows(cast_lists)}


def create_df(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark does not need to start Python workers to read it."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, map(list, zip(*data))))), struct_type
    )


def memberships(spark: SparkSession, groups: dict[int, set[str]]) -> DataFrame:
    pairs = [(group, item) for group, items in groups.items() for item in sorted(items)]
    return create_df(spark, "group bigint, item string", pairs)


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time of every file under `root_dir`, to detect whether a job rewrote it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, rounding floats to nine places and treating naive timestamps as UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order. Tables align by column name."""
    if not isinstance(expected, list):
        assert sorted(expected.schema.names) == sorted(actual.schema.names)
        expected = rows(expected.select(actual.schema.names))
    got = Counter(rows(actual))
    want = Counter(map(_to_hashable, expected))
    assert (
        got == want
    ), f"unexpected: {list(got - want)[:5]}, missing: {list(want - got)[:5]}"


@contextmanager
def failing(table: DataFrame):
    """Yield the DataFrame with an injected task failure, and assert that the `with` block raises it."""
    with pytest.raises(Exception, match="made-up failure"):
        yield table.coalesce(1).filter(
            assert_true(spark_partition_id() < 0, "made-up failure").isNull()
        )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Override the Spark session configuration for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return value
