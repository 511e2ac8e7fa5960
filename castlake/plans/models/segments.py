"""Cluster characters into segments by publication counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log1p

from castlake.operators.clustering import k_means
from castlake.sources import tables
from castlake.sources.catalogue import COUNT_COLUMNS


def cluster_characters(characters: DataFrame, k: int = 5) -> DataFrame:
    """Run k-means on each id's maximum counts, log-scaled so that a few outliers don't dominate the clusters."""
    features = [
        log1p(greatest(F.max(column), lit(0))).alias(column) for column in COUNT_COLUMNS
    ]
    return k_means(characters.groupBy("id").agg(*features), "id", COUNT_COLUMNS, k)


def character_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each character to one of five segments, with its distance from the segment centroid."""
    return cluster_characters(tables.silver_characters(spark, data_dir))
