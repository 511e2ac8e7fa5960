"""Predict which characters will reappear in a future event."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log1p, when

from castlake.plans.views import get_current_appearances
from castlake.sources import tables
from castlake.sources.scratch import materialize, materialize_with_metrics


def build_career_features(
    yearly_counts: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    """Build historical `features` and the `returned` label for each member with an event before year `cutoff`.

    `returned` is true if the member has an event starting within `horizon` years from `cutoff`.
    """
    year, event_count = col("year"), col("events")
    is_before_cutoff = year < cutoff
    member_stats = yearly_counts.groupBy("character_id").agg(
        F.sum(when(is_before_cutoff, event_count)).alias("past_events"),
        F.sum(
            when(year.between(cutoff - horizon, cutoff - 1), event_count).otherwise(0)
        ).alias("recent_events"),
        (cutoff - F.max(when(is_before_cutoff, year))).alias("idle_years"),
        (cutoff - F.min(year)).alias("age"),
        F.max(year.between(cutoff, cutoff + horizon - 1)).alias("returned"),
    )
    features = array(
        *map(log1p, ("past_events", "recent_events", "idle_years", "age"))
    ).alias("features")
    return member_stats.dropna(subset="past_events").select(
        "character_id", "past_events", "returned", features
    )


def predict_returns(
    events: DataFrame, cutoff: int = 2010, horizon: int = 5
) -> DataFrame:
    """Predict each member's probability of appearing in an event starting within `horizon` years from `cutoff`.

    A logistic regression is trained with the cutoff shifted back by one horizon, so all training
    labels precede `cutoff`. `returned` is the ground truth, for evaluation only.
    """
    by_start_year = get_current_appearances(events).groupBy(
        "character_id", F.year("first_day").alias("year")
    )
    yearly_counts = materialize(by_start_year.agg(count("*").alias("events")))
    training_df = build_career_features(
        yearly_counts.filter(col("year") < cutoff), cutoff - horizon, horizon
    )
    # Many training examples are identical, so deduplicate them into weighted rows to speed up each optimiser pass.
    training_df, metrics = materialize_with_metrics(
        training_df.groupBy(
            "features", col("returned").cast("double").alias("label")
        ).agg(count("*").alias("weight")),
        both_outcomes=F.min("label") < F.max("label"),
    )
    log_odds = _fit_log_odds(training_df) if metrics["both_outcomes"] else lit(0.0)
    probability = 1 / (1 + exp(-log_odds))
    return (
        build_career_features(yearly_counts, cutoff, horizon)
        .withColumn("probability", probability)
        .drop("features")
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression over `features`."""
    regression = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-3)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = [
        col("features")[index] * float(coefficient)
        for index, coefficient in enumerate(model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def character_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reappearing by 2014, and the actual outcome, for characters seen before 2010."""
    return predict_returns(tables.silver_events(spark, data_dir))
