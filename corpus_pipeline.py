"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last are filters that preserve the input
schema. Models are trained on the labelled documents in `sf_dir`, which also holds the benchmark.
Null text is treated as empty, and empty input produces empty output.

To write the sequences, run: spark-submit corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from castlake.llm import decontamination, packing, quality, queries, simhash, toxicity
from castlake.llm.corpus import read_table
from castlake.llm.subwords import tokenizer_path
from castlake.session import get_session
from castlake.sources.scratch import materialize, release


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by the quality classifier."""
    return quality.filter_by_quality(
        docs, queries.fit_corpus_quality_model(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity lexicon."""
    return toxicity.drop_toxic_documents(
        docs, queries.fit_corpus_lexicon(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an n-gram from a benchmark item."""
    index_df = decontamination.build_index(docs)
    matches_df = decontamination.find_matches(
        index_df, read_table(spark, sf_dir, "benchmark")
    )
    release(index_df)
    return decontamination.drop_contaminated(docs, matches_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum, and its sequence and offset."""
    chunks_df = packing.chunk_documents(docs, tokenizer_path())
    packed_df = packing.pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds the documents, labels and benchmark tables",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(get_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
