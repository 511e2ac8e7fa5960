"""Predict an event's duration from its title and cast size.

The model is ln(1 + days) = level + slope * ln(1 + members), where `level` is an intercept per `kind`
(the last word of the title). Intercepts are medians, as some recorded dates are extreme outliers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    percentile_approx,
    substring_index,
    trim,
    var_pop,
    year,
    zeroifnull,
)

from castlake.operators.joins import null_safe_join
from castlake.plans.views import (
    get_current_casts,
    current_rows,
    span_bound_aggregates,
    with_dates,
)
from castlake.sources import tables
from castlake.sources.scratch import materialize

# Prior weight, in events, for shrinking each kind's intercept towards the global intercept.
_PRIOR_EVENTS = 0.5


def build_event_features(events: DataFrame) -> DataFrame:
    """Compute `first_day`, `actual_days`, `kind` and `log_cast` for each current event with dates."""
    last_word = substring_index(lower(trim(F.min("title"))), " ", -1)
    by_event = with_dates(current_rows(events)).groupBy(col("id").alias("event_id"))
    dated_events = by_event.agg(
        *span_bound_aggregates(), last_word.alias("kind")
    ).dropna(subset="first_day")
    return dated_events.join(
        get_current_casts(events).groupBy("event_id").count(), "event_id", "left"
    ).select(
        "event_id",
        "first_day",
        datediff("last_day", "first_day").alias("actual_days"),
        "kind",
        log1p(zeroifnull("count")).alias("log_cast"),
    )


@dataclass(frozen=True)
class LengthModel:
    """Event duration model with a shared slope and an intercept per kind.

    `levels` maps `kind` to its intercept (`level`) and can be arbitrarily large. Unseen kinds
    fall back to `overall_level`.
    """

    slope: float
    overall_level: float
    levels: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "LengthModel":
        log_days = log1p("actual_days")
        event_count = count("*")
        # Estimate the slope within each kind so that kinds with large casts don't bias it.
        moments = features.groupBy("kind").agg(
            (covar_pop("log_cast", log_days) * event_count).alias("joint"),
            (var_pop("log_cast") * event_count).alias("spread"),
        )
        slope = moments.select(F.sum("joint") / (F.sum("spread") + 1)).first()[0] or 0.0
        median_residual = percentile_approx(log_days - slope * col("log_cast"), 0.5)
        global_intercept = features.select(median_residual).first()[0] or 0.0
        smoothed_intercept = (
            median_residual * event_count + global_intercept * _PRIOR_EVENTS
        ) / (event_count + _PRIOR_EVENTS)
        return cls(
            slope,
            global_intercept,
            features.groupBy("kind").agg(smoothed_intercept.alias("level")),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a `predicted_days` column, computed only from `kind` and `log_cast`."""
        log_days = coalesce("level", lit(self.overall_level)) + self.slope * col(
            "log_cast"
        )
        predicted_days = expm1(greatest(log_days, lit(0.0)))
        return (
            null_safe_join(features, self.levels, ["kind"], "left")
            .withColumn("predicted_days", predicted_days)
            .drop("level")
        )


def predict_lengths(events: DataFrame, from_year: int = 2010) -> DataFrame:
    """Train on events that start before `from_year` and predict the durations of the rest."""
    features = materialize(build_event_features(events))
    is_train = year("first_day") < from_year
    model = LengthModel.fit(features.filter(is_train))
    return model.predict(features.filter(~is_train)).select(
        "event_id", "actual_days", "predicted_days"
    )


def event_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for events from 2010 onwards, training on earlier events."""
    return predict_lengths(tables.silver_events(spark, data_dir))
