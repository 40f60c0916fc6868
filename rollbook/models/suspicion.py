"""Rank school years by signals of inflated or fabricated counts.

There are no labelled cases, so this is unsupervised anomaly detection: the model learns each signal's distribution
among schools of similar size. A school year's score is the sum of its signals' surprisals, each the negative log
of the fraction of peers with an equal or stronger signal (based on Li et al., "ECOD", TKDE 2022).
A high score warrants review but is not proof of misreporting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import (
    get_latest_register_entries,
    value_at_offset,
    partition_returns_by_school,
)
from rollbook.functions.dates import utc_day
from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import number_in_order
from rollbook.schemas import COUNT_COLUMNS

# Each signal is a SQL aggregate over a school year's returns; larger values are more anomalous. Shares are
# smoothed by adding 2 to the grade count, so a coincidence in a very small school carries little weight.
ANOMALY_SIGNALS = {
    "round_numbers": "count_if(total_enrollment > 0 AND total_enrollment % 5 = 0) / (count(*) + 2)",
    "even_sex_split": "count_if(male_enrollment > 0 AND male_enrollment = female_enrollment) / (count(*) + 2)",
    "same_size_grades": "(count(*) - size(collect_set(total_enrollment))) / (count(*) + 2)",
    "copied_last_year": "count_if(total_enrollment > 0 AND total_enrollment = year_before) / (count(*) + 2)",
    "cohorts_swelled": "log2(try_divide(sum(if(intake IS NULL, 0D, total_enrollment)), sum(double(intake))))",
    "oversized_grade": "log10(try_divide(max(total_enrollment), median(total_enrollment)))",
    "closed_or_unregistered": "int(bool_or(NOT is_open))",
}

# Strengths are quantized into this many steps between 0 and 1, which bounds the model size.
_STRENGTH_STEPS = 20
_BASELINE_KEYS = ["size_class", "sign", "strength"]


def compute_signals(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the ``strength`` of each signal (``sign``) per school and year, with ``size_class`` and ``learners``."""
    schools = get_latest_register_entries(
        register, "changed_at", "successor_id"
    ).select(
        "school_id", "successor_id", F.year(utc_day("changed_at")).alias("changed_in")
    )
    is_open = (
        "changed_in IS NOT NULL AND (successor_id IS NULL OR changed_in >= ay_start)"
    )
    strengths = (
        f"int(least(greatest({expr}, 0), 1) * {_STRENGTH_STEPS}) AS {name}"
        for name, expr in ANOMALY_SIGNALS.items()
    )
    return (
        partition_returns_by_school(silver, *COUNT_COLUMNS)
        .withColumns(
            {
                "year_before": value_at_offset("total_enrollment", years=-1),
                "intake": value_at_offset("total_enrollment", years=-1, grades=-1),
            }
        )
        .join(schools, "school_id", "left")
        .withColumn("is_open", F.expr(is_open))
        .groupBy("school_id", "ay_start")
        .agg(
            F.expr("try_sum(total_enrollment) AS learners"),
            F.expr(
                "int(log2(least(greatest(median(total_enrollment), 8), 128))) AS size_class"
            ),
            *map(F.expr, strengths),
        )
        .unpivot(
            ["school_id", "ay_start", "learners", "size_class"],
            list(ANOMALY_SIGNALS),
            "sign",
            "strength",
        )
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) per size class, signal and strength, in thousandths of a bit."""
    peer_window = "PARTITION BY size_class, sign"
    tail_prob = f"sum(count) OVER ({peer_window} ORDER BY strength DESC) / sum(count) OVER ({peer_window})"
    return (
        signals.groupBy(_BASELINE_KEYS)
        .count()
        .selectExpr(*_BASELINE_KEYS, f"int(-1000 * log2({tail_prob})) AS surprise")
    )


def rank_school_years(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each school year's anomaly ``score`` in bits, top signal (``main_sign``) and one-based ``audit_rank``."""
    scored = (
        lookup_join(signals, baselines, _BASELINE_KEYS)
        .groupBy("school_id", "ay_start", "learners")
        .agg(
            F.expr("-sum(surprise) AS priority"),
            F.expr(
                "max(struct(surprise, sign)) FILTER (WHERE surprise > 0) AS strongest"
            ),
        )
    )
    return number_in_order(
        scored, ["priority", "school_id", "ay_start"], "audit_rank"
    ).selectExpr(
        "audit_rank",
        "school_id",
        "ay_start",
        "learners",
        "-priority / 1000 AS score",
        "strongest.sign AS main_sign",
    )
