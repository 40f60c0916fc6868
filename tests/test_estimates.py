"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from rollbook.catalog import expand_sql_references
from rollbook.estimates import queries, sketches
from rollbook.estimates.sampling import stratified_sample
from tests.support import run_sql, collect_tuples


def run_exact_query(sql, tables):
    return [
        tuple(row.values())
        for row in run_sql(expand_sql_references(sql), tables.folder).to_pylist()
    ]


def test_school_counts_are_within_five_percent(spark, any_tables):
    sql = """
        SELECT ay_start, region_clean, count(DISTINCT school_id), count(*) FROM enrollment_history
        WHERE school_id IS NOT NULL GROUP BY CUBE (ay_start, region_clean)
    """
    expected = {
        row[:2]: (pytest.approx(row[2], rel=0.05, abs=2), row[3])
        for row in run_exact_query(sql, any_tables)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(
            queries.approx_reporting_schools(spark, any_tables.folder)
        )
    } == expected


def test_merged_sketches_do_not_double_count_schools(awkward_tables):
    sketch_df = sketches.build_school_sketches(awkward_tables.history)
    columns = ("ay_start", "region_name", "schools")
    assert collect_tuples(
        sketches.estimate_distinct_schools(sketch_df.union(sketch_df)), *columns
    ) == collect_tuples(sketches.estimate_distinct_schools(sketch_df), *columns)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_tables):
    sql = "WITH $facts SELECT ay_start, region_name, list(total_enrollment) FROM facts GROUP BY ALL"
    groups = {
        (year, region): sorted(sizes)
        for year, region, sizes in run_exact_query(sql, any_tables)
    }
    for year, region, count, *quantiles in collect_tuples(
        queries.approx_grade_size_quantiles(spark, any_tables.folder)
    ):
        sizes = groups.pop((year, region))
        assert count == len(sizes)
        for fraction, size in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            tolerance = 0.002 * count + 1
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= fraction * count
                <= bisect_right(sizes, size) + tolerance
            )
    assert not groups


def test_duplicate_screening_has_no_false_negatives_and_few_false_positives(
    spark, any_tables
):
    sql = """
        WITH $landed, dated AS (SELECT *, ingested_at < TIMESTAMPTZ '2021-10-01 00:00:00+00' AS is_old FROM landed)
        SELECT bronze_id, to_json(content), bool_or(is_old) OVER (PARTITION BY content) FROM dated QUALIFY NOT is_old
    """
    new_rows = run_exact_query(sql, any_tables)
    maybe_seen = dict(
        collect_tuples(
            queries.approx_seen_before(spark, any_tables.folder),
            "bronze_id",
            "maybe_seen",
        )
    )
    assert maybe_seen.keys() == {row_id for row_id, *_ in new_rows}
    assert all(maybe_seen[row_id] for row_id, _, seen in new_rows if seen)
    unseen = {
        (content, maybe_seen[row_id]) for row_id, content, seen in new_rows if not seen
    }
    assert len(unseen) == len(dict(unseen))
    assert sum(is_flagged for _, is_flagged in unseen) <= 0.01 * len(unseen)


def test_sample_has_expected_size_and_weights_per_stratum(spark, any_tables):
    strata = ["ay_start", "region_clean"]
    history = any_tables.history.toArrow().to_pandas()
    sample = queries.audit_sample(spark, any_tables.folder).toArrow().to_pandas()
    sizes = history.groupby(strata).size()
    variances = history.groupby(strata).total_enrollment.var().fillna(0)
    sample_sizes = sizes.clip(upper=20)

    assert sample.silver_id.is_unique and len(sample.merge(history)) == len(sample)
    assert sample.groupby(strata).size().equals(sample_sizes)
    assert sample.groupby(strata).weight.sum().to_list() == pytest.approx(
        sizes.to_list()
    )
    standard_error = math.sqrt(
        (sizes * (sizes - sample_sizes) * variances / sample_sizes).sum()
    )
    assert (
        abs(
            (sample.weight * sample.total_enrollment).sum()
            - history.total_enrollment.sum()
        )
        <= 4 * standard_error
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).selectExpr("id", "id % 3 AS stratum")
    baseline, shuffled, reseeded = (
        collect_tuples(stratified_sample(source_df, ["stratum"], "id", seed=seed), "id")
        for source_df, seed in [(df, 1), (df.repartition(7), 1), (df, 2)]
    )
    assert baseline == shuffled != reseeded
