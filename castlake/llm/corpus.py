"""Corpus table access, and the document and label conventions shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to use all cores. Large tables are never shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(n_cores)
        if _BYTES_PER_CORE < size_bytes < n_cores * _BYTES_PER_CORE
        else df
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def document_key() -> Column:
    """Return a composite key that tolerates duplicate or null ids. Rows with the same id and text share a key."""
    # Cast to the type a stored key is read back with. Mismatched join key types would cost an extra shuffle.
    return struct(doc_id(), xxhash64(text_bytes())).cast(KEY_TYPE)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id`, modulo `n_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for a deterministic sample of at most `max_rows` labelled ids.

    Null ids and labels are ignored, and an id with conflicting labels counts as positive. Only the
    sampled labels are broadcast, so the join does not shuffle any text.
    """
    valid_labels = labels.select(
        doc_id(), (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    # Downsample the labels first, because the final sample is taken in a single task.
    n_ids = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    candidate_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(n_ids, 1))) < 2 * max_rows
    )
    deduplicated_labels = candidate_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return spread(documents.select(doc_id(), text_bytes())).join(
        broadcast(sampled_labels), "doc_id"
    )
