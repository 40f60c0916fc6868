"""Cluster schools into peer groups for like-for-like comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import latest_returns
from rollbook.functions.education import education_level
from rollbook.models.features import vector
from rollbook.sources.scratch import materialize
from rollbook.vocabulary import ELEMENTARY, JUNIOR_HIGH, REPORT_YEAR

FEATURES = ("elementary_share", "jhs_share", "female_share", "log_size")


def build_school_profiles(silver: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute the level mix, gender mix and size of every school that has learners in ``year``."""
    return (
        latest_returns(
            silver.filter(f"ay_start = {year}"), "female_enrollment", "total_enrollment"
        )
        .withColumn("level", education_level())
        .groupBy("school_id")
        .agg(
            F.expr(
                f"sum(if(level = '{ELEMENTARY}', total_enrollment, 0)) AS elementary"
            ),
            F.expr(
                f"sum(if(level = '{JUNIOR_HIGH}', total_enrollment, 0)) AS junior_high"
            ),
            F.expr("sum(female_enrollment) AS female"),
            F.expr("sum(total_enrollment) AS learners"),
        )
        .filter("learners > 0")
        .selectExpr(
            "school_id",
            "elementary / learners AS elementary_share",
            "junior_high / learners AS jhs_share",
            "female / learners AS female_share",
            "log10(learners) AS log_size",
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each school a zero-based ``segment`` using k-means on the unscaled features."""
    profiles = materialize(profiles)
    # Spark's k-means fails unless there are at least two distinct points.
    if not profiles.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in FEATURES)
    ).first()[0]:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", vector(FEATURES))
    # With the default of two initialization steps, a few outliers can result in fewer centroids than segments.
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.002,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
