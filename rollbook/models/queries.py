"""Queries that train and apply each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import dropout, forecast, segments, suspicion
from rollbook.sources.scratch import materialize, scratch_path
from rollbook.sources.tables import InputTables
from rollbook.vocabulary import REPORT_YEAR

# The last year with a known outcome. Models are trained on earlier years and evaluated on this one.
HELD_OUT_YEAR = REPORT_YEAR - 1


def dropout_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 2022 junior high cohort's risk of shrinking sharply, using a model trained on earlier years."""
    tables = InputTables(spark, data_dir)
    features_df = materialize(
        dropout.build_cohort_features(tables.history, tables.register, HELD_OUT_YEAR)
    )
    model_path = scratch_path(spark, "dropout_model")
    dropout.train(features_df.filter(f"ay_start < {HELD_OUT_YEAR}"), model_path)
    scored = dropout.score(
        features_df.filter(f"ay_start = {HELD_OUT_YEAR}"), model_path
    )
    dropout.evaluate(scored)
    return scored


def enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2023 enrollment per school and grade from data up to 2022, alongside the actual totals."""
    features_df = materialize(
        forecast.build_forecast_features(
            InputTables(spark, data_dir).history, HELD_OUT_YEAR
        )
    )
    model_path = scratch_path(spark, "forecast_model")
    forecast.train(features_df.filter(f"ay_start < {HELD_OUT_YEAR}"), model_path)
    forecasts = forecast.predict(
        features_df.filter(f"ay_start = {HELD_OUT_YEAR}"), model_path
    )
    forecast.evaluate(forecasts)
    return forecasts.drop("lower_total")


def school_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 2023 schools into five peer segments by level mix, gender mix and size."""
    return segments.assign_segments(
        segments.build_school_profiles(InputTables(spark, data_dir).history)
    )


def suspicious_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every school year for audit by signals of inflated or fabricated counts."""
    tables = InputTables(spark, data_dir)
    signals = materialize(suspicion.compute_signals(tables.history, tables.register))
    return suspicion.rank_school_years(signals, suspicion.fit_baselines(signals))
