"""Segment subscribers by network usage with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from cellmeter.functions import measures
from cellmeter.sources.scratch import materialize

_FEATURES = ("call_count", "sms_count", "data_mb", "recharge_amount")

# An unexplained variance ratio above this threshold is treated as a poor initialisation.
_POOR_FIT_THRESHOLD = 0.5


def assign_segments(
    events: DataFrame, num_segments: int = 4, max_attempts: int = 10, seed: int = 0
) -> DataFrame:
    """Return each subscriber's usage totals and zero-based ``segment``.

    Usage is heavy-tailed, so each total is transformed with ``ln(1 + x)`` and standardised.
    K-means is restarted only if it leaves a segment empty or fits poorly.
    """
    usage = materialize(
        events.groupBy("msisdn").agg(
            measures.call_count().alias("call_count"),
            measures.sms_count().alias("sms_count"),
            measures.data_mb().alias("data_mb"),
            measures.recharge_amount().alias("recharge_amount"),
        )
    )
    feature_cols = _standardise_features(usage)
    if not feature_cols or num_segments == 1:
        return usage.withColumn("segment", lit(0))
    features = usage.withColumn("features", array_to_vector(array(*feature_cols)))
    model = _fit_kmeans(
        features, len(feature_cols), num_segments, range(seed, seed + max_attempts)
    )
    return model.transform(features).drop("features")


def _standardise_features(usage: DataFrame) -> list[Column]:
    """Return standardised log features, dropping constant ones as they carry no information."""
    log_cols = [log1p(name) for name in _FEATURES]
    stats = usage.agg(
        *[array(avg(x), stddev_pop(x), F.max(x) - F.min(x)) for x in log_cols]
    )
    return [
        (x - mean) / stddev
        for x, (mean, stddev, value_range) in zip(log_cols, stats.first())
        if value_range
    ]


def _fit_kmeans(
    features: DataFrame, total_variance: float, k: int, seeds: range
) -> KMeansModel:
    """Return the first acceptable fit, or the lowest-cost one with the most non-empty clusters."""
    candidates = {}
    for seed in seeds:
        kmeans = KMeans(k=k, predictionCol="segment", tol=0.02, maxIter=100, seed=seed)
        model = kmeans.fit(features)
        sizes = [size for size in model.summary.clusterSizes if size]
        unexplained_ratio = model.summary.trainingCost / sum(sizes) / total_variance
        if unexplained_ratio == 0 or (
            len(sizes) == k and unexplained_ratio <= _POOR_FIT_THRESHOLD
        ):
            return model
        candidates[-len(sizes), unexplained_ratio] = model
    return candidates[min(candidates)]
