"""Queries that run each operator on its full input table in `data_dir`, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from castlake.llm import (
    archives,
    decontamination,
    language_model,
    licenses,
    packing,
    quality,
    search,
    simhash,
    toxicity,
)
from castlake.llm.additive import AdditiveModel
from castlake.llm.corpus import in_fold, read_table, spread
from castlake.llm.license_rules import BASE
from castlake.llm.subwords import tokenizer_path
from castlake.sources.scratch import create_temp_folder

# (number of folds, fold held out from training) for each model.
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Fit the toxicity lexicon on the labelled documents outside the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the quality model on the labelled documents outside the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    score = toxicity.toxicity_score(spark, fit_corpus_lexicon(spark, data_dir))
    return _predict_holdout(
        read_table(spark, data_dir, "documents"),
        TOXICITY_HOLDOUT,
        score,
        toxicity.THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    score = quality.quality_score(spark, fit_corpus_quality_model(spark, data_dir))
    return _predict_holdout(
        read_table(spark, data_dir, "documents"),
        QUALITY_HOLDOUT,
        score,
        quality.THRESHOLD,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).select(
        "document.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("representative.doc_id").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product of every 50th vector, with components quantized to 1/256."""
    vector = search.quantize_vector(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), vector
    )
    return search.top_k_inner_products(
        vectors.filter(col("id") % 50 == 0), vectors, k=5
    ).withColumnRenamed("id", "vec_id")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to archives in `folder` (a temporary folder by default) and read the captures back."""
    folder = folder or create_temp_folder(spark, "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return archives.read_capture_history(spark, folder).drop(
        "url", "filename", "offset", "length"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under attention and word-count models trained on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_training = ~in_fold(*LANGUAGE_MODEL_HOLDOUT)
    segments = language_model.encode_corpus(
        documents, is_training, tokenizer_path(tokenizer_dir)
    )
    scored_df = language_model.score_documents(segments, language_model.train(segments))
    held_out = (~col("training")).alias("held_out")
    return scored_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of matches for the three base license phrases."""
    base_detections = F.filter("detections", lambda detection: detection.kind == BASE)
    scanned_df = licenses.scan_licenses(
        read_table(spark, data_dir, "documents")
    ).withColumn("base", base_detections)
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences, with a checksum replacing its token ids."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _predict_holdout(
    documents: DataFrame, holdout: tuple[int, int], score: Column, threshold: float
) -> DataFrame:
    scored_df = spread(documents).select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
