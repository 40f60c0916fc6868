"""Tests that evaluate the models on held-out data."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from rollbook.catalog import expand_sql_references
from rollbook.models import dropout, forecast, queries, segments
from rollbook.vocabulary import GRADES
from tests.support import (
    NOON,
    assert_same_rows,
    counts,
    run_sql,
    get_shared_data_dir,
    silver_rows,
    collect_tuples,
    write_tables,
)

COHORTS_SQL = """
    WITH $returns
    SELECT this.school_id, this.grade_level, this.total_enrollment AS learners,
           (100 * later.total_enrollment < 85 * this.total_enrollment)::INTEGER AS outcome, this.ay_start
    FROM returns AS this
    LEFT JOIN returns AS later ON later.school_id = this.school_id
     AND later.ay_start = this.ay_start + 1 AND later.grade_order = this.grade_order + 1
    WHERE this.grade_order BETWEEN 7 AND 9 AND this.total_enrollment > 0
"""

GRADES_2022_SQL = """
    WITH $returns
    SELECT this.school_id, this.grade_level, this.total_enrollment AS last_total,
           later.total_enrollment AS actual_total, coalesce(below.total_enrollment, last_total) AS lower_total
    FROM returns AS this
    LEFT JOIN returns AS later ON later.school_id = this.school_id
     AND later.ay_start = 2023 AND later.grade_order = this.grade_order
    LEFT JOIN returns AS below ON below.school_id = this.school_id
     AND below.ay_start = 2022 AND below.grade_order = this.grade_order - 1
    WHERE this.ay_start = 2022
"""

PROFILES_SQL = """
    WITH $returns
    SELECT school_id, sum(if(grade_order <= 6, total_enrollment, 0)) / sum(total_enrollment) AS elementary_share,
           sum(if(grade_order BETWEEN 7 AND 10, total_enrollment, 0)) / sum(total_enrollment) AS jhs_share,
           sum(female_enrollment) / sum(total_enrollment) AS female_share, log10(sum(total_enrollment)) AS log_size
    FROM returns WHERE ay_start = 2023 GROUP BY school_id HAVING sum(total_enrollment) > 0
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (labels == 0).sum()
    )


def test_dropout_risk_auc_exceeds_school_history_baseline(spark):
    data_dir = get_shared_data_dir("sf0.01")
    scored_pdf = (
        queries.dropout_risk_scores(spark, data_dir).toArrow().to_pandas().dropna()
    )
    history_pdf = (
        run_sql(expand_sql_references(COHORTS_SQL), data_dir)
        .to_pandas()
        .query("ay_start < 2022")
    )
    baseline = scored_pdf.school_id.map(
        history_pdf.groupby("school_id").outcome.mean()
    ).fillna(history_pdf.outcome.mean())
    assert (
        area_under_roc(scored_pdf.outcome, scored_pdf.risk)
        > area_under_roc(scored_pdf.outcome, baseline)
        > 0.5
    )
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.outcome.mean(), abs=0.05)


def test_every_cohort_has_valid_risk_score(spark, awkward_tables):
    scored = queries.dropout_risk_scores(spark, awkward_tables.folder).toArrow()
    expected = run_sql(
        expand_sql_references(f"{COHORTS_SQL} AND this.ay_start = 2022"),
        awkward_tables.folder,
    )
    assert_same_rows(scored.drop("risk"), expected.drop("ay_start"))
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def test_forecast_has_lower_mae_than_both_baselines(spark):
    data_dir = get_shared_data_dir("sf0.01")
    reference_pdf = run_sql(
        expand_sql_references(GRADES_2022_SQL), data_dir
    ).to_pandas()
    eval_pdf = reference_pdf.merge(
        queries.enrollment_forecast(spark, data_dir).toArrow().to_pandas()
    ).dropna()
    mae = (
        eval_pdf[["forecast_total", "last_total", "lower_total"]]
        .sub(eval_pdf.actual_total, axis=0)
        .abs()
        .mean()
    )
    assert len(eval_pdf) > 500 and mae.forecast_total < 0.9 * min(
        mae.last_total, mae.lower_total
    )


def test_forecast_is_deterministic_and_covers_every_grade(spark, awkward_tables):
    first_run, second_run = (
        queries.enrollment_forecast(spark, awkward_tables.folder).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert_same_rows(
        first_run.drop("forecast_total"),
        run_sql(expand_sql_references(GRADES_2022_SQL), awkward_tables.folder).drop(
            "lower_total"
        ),
    )
    assert all(0 <= total < np.inf for total in first_run["forecast_total"].to_pylist())


def test_features_do_not_leak_future_data(awkward_tables):
    def build_features(silver_df):
        cohorts_df = dropout.build_cohort_features(
            silver_df, awkward_tables.register, 2022
        ).drop("outcome")
        return (
            cohorts_df.toArrow(),
            forecast.build_forecast_features(silver_df, 2022)
            .drop("actual_total", "next_size")
            .toArrow(),
        )

    for with_future, without_future in zip(
        build_features(awkward_tables.history),
        build_features(awkward_tables.history.where("ay_start < 2023")),
    ):
        assert_same_rows(with_future, without_future)


def test_models_handle_missing_prior_years(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, enrollment_history=silver_rows({"ay_start": 2022}, {"school_id": 2})
    )
    assert collect_tuples(queries.dropout_risk_scores(spark, data_dir)) == [
        (1, "Grade 7", 100, None, pytest.approx(0.5))
    ]
    assert collect_tuples(queries.enrollment_forecast(spark, data_dir)) == [
        (1, "Grade 7", 100, None, 100.0)
    ]
    assert collect_tuples(queries.school_segments(spark, data_dir)) == [
        (2, 0.0, 1.0, 0.4, 2.0, 0)
    ]


def test_segments_have_lower_inertia_than_size_quintiles(spark):
    data_dir = get_shared_data_dir("sf0.01")
    result = queries.school_segments(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop("segment"), run_sql(expand_sql_references(PROFILES_SQL), data_dir)
    )

    schools_pdf = result.to_pandas().sort_values(["log_size", "school_id"])
    points = schools_pdf[list(segments.FEATURES)].to_numpy()
    centroids = schools_pdf.groupby("segment")[list(segments.FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(5))
    assert (squared_distances.argmin(axis=1) == schools_pdf.segment).mean() >= 0.98
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert (
        squared_distances[range(len(points)), schools_pdf.segment].sum()
        < baseline_inertia
    )


def test_every_school_is_segmented_and_every_school_year_is_ranked(
    spark, awkward_tables
):
    data_dir = awkward_tables.folder
    segmented = queries.school_segments(spark, data_dir).toArrow()
    assert_same_rows(
        segmented.drop("segment"),
        run_sql(expand_sql_references(PROFILES_SQL), data_dir),
    )

    ranking = (
        queries.suspicious_return_scores(spark, data_dir)
        .toArrow()
        .sort_by("audit_rank")
    )
    school_years = run_sql(
        expand_sql_references(
            "WITH $returns SELECT DISTINCT school_id, ay_start FROM returns"
        ),
        data_dir,
    )
    assert_same_rows(ranking.select(["school_id", "ay_start"]), school_years)
    scores = ranking["score"].to_pylist()
    assert scores == sorted(scores, reverse=True) and scores[-1] >= 0


def test_fabricated_counts_rank_high_in_audit(spark, tmp_path):
    # Synthetic schools. The first four each falsify their 2023 returns in a different way.
    rng = Random(1)
    rows = []
    for school_id in range(1, 301):
        cohorts = [(rng.randint(17, 30), rng.randint(17, 30)) for _ in range(9)]
        true_counts = cohorts[:8]
        fabricated_counts = {
            1: [(25, 25)] * 8,
            2: cohorts[1:],
            3: [(male + 7, female + 7) for male, female in true_counts],
            4: [(230, 251), *true_counts[1:]],
        }
        for year, grade_counts in (
            (2022, cohorts[1:]),
            (2023, fabricated_counts.get(school_id, true_counts)),
        ):
            for grade, pair in zip(GRADES, grade_counts):
                rows.append(
                    {
                        "school_id": school_id,
                        "ay_start": year,
                        "grade_level": grade,
                        **counts(*pair, sum(pair)),
                    }
                )
    register_rows = [
        {"entry_id": school_id, "school_id": school_id, "changed_at": NOON}
        for school_id in range(1, 300)
    ]
    data_dir = write_tables(
        tmp_path, enrollment_history=silver_rows(*rows), school_register=register_rows
    )

    ranking = collect_tuples(
        queries.suspicious_return_scores(spark, data_dir),
        "audit_rank",
        "school_id",
        "ay_start",
        "main_sign",
    )
    assert [rank for rank, *_ in ranking] == list(range(1, 601))
    top_signals = {
        school_id: signal for _, school_id, year, signal in ranking[:30] if year == 2023
    }
    assert ranking[0][1:3] == (1, 2023)
    assert [top_signals.get(school_id) for school_id in (2, 3, 4, 300)] == [
        "copied_last_year",
        "cohorts_swelled",
        "oversized_grade",
        "closed_or_unregistered",
    ]
