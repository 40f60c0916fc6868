"""Stratified sampling for field verification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.hashing import draw
from rollbook.operators.ranking import first_rows_per_group


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    sample_size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return a simple random sample of ``sample_size`` rows per stratum. Smaller strata are included in full.

    Selection depends only on the seed and the unique ``id_column``. Adds ``stratum_rows`` and ``weight``,
    the number of rows each sampled row represents. The ``strata`` columns must not contain nulls.
    """
    hashed_rows = df.withColumn("lot", draw("sample", seed, id_column))
    sampled_rows = first_rows_per_group(
        hashed_rows, strata, {"lot": "asc", id_column: "asc"}, sample_size
    )
    stratum_counts = df.groupBy(*strata).agg(F.expr("count(*) AS stratum_rows"))
    return sampled_rows.join(stratum_counts, list(strata)).selectExpr(
        *df.columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
    )
