"""Churn prediction: the probability that a subscriber is about to become inactive."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    when,
)

from cellmeter.functions.clock import DAY, WEEK, to_micros, micros_between
from cellmeter.functions.measures import is_event_type
from cellmeter.sources.scratch import materialize
from cellmeter.vocabulary import RECHARGE


def churn_scores(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Estimate the churn probability of each subscriber seen before ``cutoff``.

    Churn means having no events in the ``horizon`` after the cutoff. A logistic regression is
    trained with the cutoff moved back one horizon, so its labels are known by ``cutoff``. Later
    events are only used to populate ``went_silent``, for evaluating the scores.
    """
    training_cutoff = cutoff - horizon
    event_time = col("event_time")

    def is_inactive_after(start: datetime) -> Column:
        return (
            count_if((event_time >= lit(start)) & (event_time < lit(start + horizon)))
            == 0
        )

    subscribers = materialize(
        events.filter(event_time < lit(cutoff + horizon))
        .groupBy("msisdn")
        .agg(
            F.min(event_time).alias("first_seen"),
            _activity_features(training_cutoff, horizon).alias("earlier_habits"),
            is_inactive_after(training_cutoff).cast("double").alias("label"),
            _activity_features(cutoff, horizon).alias("habits"),
            is_inactive_after(cutoff).alias("went_silent"),
        )
        .filter(col("first_seen") < lit(cutoff))
    )
    training = subscribers.filter(col("first_seen") < lit(training_cutoff)).select(
        array_to_vector(col("earlier_habits")).alias("features"), "label"
    )
    sample_count, churn_count = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if churn_count in (0, sample_count):
        # With fewer than two classes to train on, fall back to a smoothed base rate.
        scored = subscribers
        score = lit((churn_count + 1) / (sample_count + 2))
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        features = array_to_vector(col("habits"))
        scored = model.transform(subscribers.withColumn("features", features))
        score = vector_to_array(col("probability"))[1]
    return scored.select("msisdn", score.alias("churn_score"), "went_silent")


def _activity_features(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a subscriber's events in the two horizons before ``as_of`` into features."""
    lookback_days = 2 * horizon / DAY
    days_ago = micros_between("event_time", lit(as_of)) / to_micros(DAY)
    age = when((days_ago > 0) & (days_ago <= lookback_days), days_ago)
    inactive_days = coalesce(F.min(age), lit(lookback_days))
    events_per_day = count(age) / (coalesce(F.max(age) - F.min(age), lit(0)) + 1)
    return array(
        inactive_days,
        log1p(inactive_days),
        log1p(count(age)),
        log1p(count_if(age <= lookback_days / 2)),
        log1p(count_if(age.isNotNull() & is_event_type(RECHARGE))),
        # Expected event count over the current inactive period at the subscriber's usual rate.
        log1p(events_per_day * inactive_days),
    )
