"""Test the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    length,
    lit,
    pmod,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from castlake.operators.joins import Resident, null_safe_join
from castlake.operators.overlap import frequent_pairs
from castlake.operators.ranking import with_row_numbers
from castlake.operators.walks import propagate_scores
from castlake.plans.fetch import paging
from castlake.plans.history import standings
from castlake.plans.lake import gold, members, silver
from castlake.plans.quality.events import dedup_silver_events
from castlake.plans.views import current_rows
from castlake.sources import tables
from castlake.sources.catalogue import OVERFLOW
from tests.catalogue import event_row, write_tables
from tests.compare import assert_rows_equal, settings

# Lower the thresholds so that Spark plans small test tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).otherwise(row_id)
    return spark.range(100_000, numPartitions=16).select(
        key.alias("key"), xxhash64(row_id).alias("value")
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_join_with_own_aggregate_splits_hot_key(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(
                null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
            )
            < 0.1
        )


@pytest.mark.parametrize("hot_id", [0, None])
def test_silver_events_distribute_hot_event_id_across_tasks(
    spark, skewed, messy_dir, hot_id
):
    events_df = skewed.select(
        lit(1).cast("bigint").alias("uploaded_at"),
        when(col("key") != 0, col("key")).otherwise(hot_id).alias("id"),
        *(
            F.hex("value").alias(column)
            for column in ("title", "description", "start", "end")
        ),
        from_json(when(col("key") != 0, '{"items": [{}]}'), silver.INLINE_CAST).alias(
            "characters"
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(
                silver.attach_members(
                    events_df, tables.pages(spark, messy_dir, OVERFLOW)
                )
            )
            < 0.1
        )


def test_current_view_distributes_hot_event_id_across_tasks(spark, skewed):
    events_df = skewed.select(
        col("key").alias("id"), pmod("value", lit(2)).alias("uploaded_at"), "value"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(current_rows(events_df)) < 0.1


def test_row_numbering_distributes_hot_key_across_tasks(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(with_row_numbers(skewed, ["key"], ["value"], "number"))
            < 0.1
        )


def test_frequent_pairs_avoid_pair_explosion_for_large_group(spark):
    # Enumerating this group's five billion pairs would take far too long for a test.
    large_group_df = spark.range(100_000).select(
        lit(0).alias("group"), col("id").alias("item")
    )
    small_group_df = spark.range(2).select(lit(1), "id")
    assert_rows_equal(
        frequent_pairs(large_group_df.union(small_group_df), 2), [(0, 1, 2)]
    )


def test_dedup_does_not_copy_description_per_member(spark, tmp_path):
    # One copy of the description per member would total 20 GB.
    large_event = event_row(
        1, [str(member) for member in range(20_000)], description="word " * 200_000
    )
    deduped_df = dedup_silver_events(
        spark, write_tables(tmp_path, silver_events=[large_event, large_event])
    )
    assert_rows_equal(
        deduped_df.select(size("characters"), length("description"), "copies"),
        [(20_000, 1_000_000, 2)],
    )


def test_flattening_does_not_shuffle(spark, sample_dir, plan):
    assert "Exchange" not in plan(
        silver.flatten_characters(tables.pages(spark, sample_dir))
    )
    assert "Exchange" not in plan(members.event_member_bridge(spark, sample_dir))


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan):
    plan_lines = plan(paging.overflow_page_plan(spark, sample_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


def test_top_characters_apply_group_limit_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        gold.get_top_characters(tables.silver_characters(spark, sample_dir))
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan_text)


def test_yearly_counts_prune_text_and_member_name_columns(spark, sample_dir, plan):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        plan(gold.characters_per_year(tables.silver_events(spark, sample_dir))),
    )
    assert not re.search("title|description|character_name", read_schema)


def test_pinned_snapshot_filter_is_pushed_down(spark, sample_dir, plan):
    plan_text = plan(standings.pinned_snapshot_leaders(spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(uploaded_at", plan_text)


def test_score_propagation_shuffles_only_scores_and_distributes_hub(spark, skewed):
    def get_shuffle_row_counts(node) -> list[int]:
        """Return the number of rows written by each exchange in an executed plan."""
        name, children = node.nodeName(), node.children()
        child_nodes = (
            [node.plan()]
            if name.endswith("QueryStage")
            else [children.apply(n) for n in range(children.size())]
        )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "Exchange"
            else []
        )
        return node_counts + [
            count for child in child_nodes for count in get_shuffle_row_counts(child)
        ]

    edges_df = skewed.select(
        (col("key") % 100).alias("item"), pmod("value", lit(500)).alias("group")
    )
    scores_df = spark.range(100).select(
        col("id").alias("item"), lit(1.0).alias("share")
    )
    with settings(spark, LARGE_SCALE_CONF), Resident(
        edges_df, "item", 500
    ) as by_item, Resident(edges_df, "group") as by_group:
        propagated_df = propagate_scores(by_item, by_group, scores_df)
        assert sum(row.share for row in propagated_df.collect()) == 100_000
        assert (
            0
            < max(
                get_shuffle_row_counts(
                    propagated_df._jdf.queryExecution().executedPlan().executedPlan()
                )
            )
            <= 16 * 500
        )
        assert largest_task_share(by_item.join(scores_df)) < 0.15


@pytest.mark.parametrize(
    "job",
    [paging.listing_page_plan, paging.overflow_page_plan, paging.landing_completeness],
)
def test_daily_check_pushes_down_snapshot_filter(spark, sample_dir, plan, job):
    pushed_filters = re.findall(
        r"PushedFilters: .*", plan(job(spark, sample_dir, snapshot=7))
    )
    assert pushed_filters and all(
        "EqualTo(uploaded_at,7)" in filters for filters in pushed_filters
    )
