import math

from pyspark.sql import functions as F

from rollbook.plans import cleaning
from rollbook.quality import queries
from rollbook.quality.defects import DefectRates, inject_defects
from rollbook.schemas import COUNT_COLUMNS
from tests.support import assert_same_rows, counts, silver, collect_tuples


def test_injects_defects_at_configured_rates_and_preserves_other_values(
    spark, any_tables
):
    clean = any_tables.history.toArrow().to_pandas().set_index("silver_id").astype(str)
    feed = (
        queries.inject_defects(spark, any_tables.folder)
        .toArrow()
        .to_pandas()
        .set_index("silver_id")
    )
    dirty = feed[feed.copy_no == 1].loc[clean.index]
    duplicates = feed[feed.copy_no == 2]
    total_deltas = dirty.total_enrollment.astype(int) - clean.total_enrollment.astype(
        int
    )

    defect_counts = {
        "repeated_row": len(duplicates),
        "null_label": dirty.sy.isna().sum(),
        "lower_case_type": (dirty.school_type != clean.school_type_clean).sum(),
        "null_male": dirty.male_enrollment.isna().sum(),
        "null_female": dirty.female_enrollment.isna().sum(),
        "shifted_total": (total_deltas != 0).sum(),
    }
    for defect, count in defect_counts.items():
        expected = getattr(DefectRates(), defect) * len(clean)
        assert 0 < count and abs(count - expected) <= 4 * math.sqrt(expected), defect
    assert total_deltas.abs().max() <= 500
    assert duplicates.assign(copy_no=dirty.copy_no).equals(dirty.loc[duplicates.index])
    for column in (
        "sy",
        "ay_start",
        "ay_end",
        "grade_level",
        "male_enrollment",
        "female_enrollment",
    ):
        assert dirty[column].fillna(clean[column]).equals(clean[column])

    region_by_alias = dict(collect_tuples(any_tables.aliases))
    assert (
        dirty.region.groupby([clean.region_clean, clean.ay_start]).nunique().max() == 1
    )
    for alias, region in set(zip(dirty.region, clean.region_clean)):
        assert region == (
            region_by_alias[alias] if region in region_by_alias.values() else alias
        )


def test_defect_injection_is_independent_of_row_order(awkward_tables):
    df = awkward_tables.history
    aliases = awkward_tables.aliases
    assert_same_rows(
        inject_defects(df.repartition(5), aliases).toArrow(),
        inject_defects(df, aliases).toArrow(),
    )


def test_cleaning_repairs_all_recoverable_defects(spark, aliases):
    df = silver(spark, *(counts(size, 2 * size, 3 * size) for size in range(500)))
    rates = DefectRates(
        repeated_row=0.3,
        null_label=0.3,
        lower_case_type=0.3,
        null_male=0.3,
        null_female=0,
        shifted_total=0,
    )
    dirty_df = inject_defects(df, aliases, rates).withColumns(
        {"bronze_id": F.expr("2 * silver_id + copy_no"), "school_id": F.lit(1)}
    )
    columns = ("sy", "ay_start", "region_clean", "school_type_clean", *COUNT_COLUMNS)
    assert collect_tuples(
        cleaning.select_valid_rows(
            cleaning.deduplicate_and_validate(dirty_df, aliases)
        ),
        *columns
    ) == collect_tuples(df, *columns)
