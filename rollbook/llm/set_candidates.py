"""Candidate generation for set similarity joins, using the size-aware method of Deng, Tao and Li (2018).

Two distinct sets with a Jaccard similarity above 0.5 share at least two elements, the first two of which appear
in both prefixes. For small sets, the 2-subsets of the prefix are enumerated, since these rarely match by chance.
Large sets have too many 2-subsets, so the posting lists of their individual prefix elements are scanned instead, for
sets that co-occur twice. The boundary between small and large is chosen to minimize the measured cost; it never
changes the result.

Sets that share a signature (a subset or an element) form a candidate block, or *cell*. The smallest set provides the
cell id, and the others are its candidates. Near duplicates share many signatures but few cells, so their pairs are
never enumerated.
"""

from fractions import Fraction
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize

# Cost of verifying one candidate from a posting list, measured in signature rows.
_CANDIDATE_COST = 8

# Co-occurrences are counted only in cells with at most this many candidates. In larger cells, all are verified.
COUNTED_GUESTS = 8

# The subset count is quadratic in set size. At typical thresholds, enumeration is never cheaper above this size.
_MAX_BOUNDARY = 128


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, boundary: int, common: bool
) -> DataFrame:
    """Generate the rare or ``common`` signatures of each set. A subset is common if both its elements are.

    ``weight`` is the number of shared elements a signature represents. ``reach`` is the maximum size of a similar
    set, assuming these elements are among the first two that the sets share.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sets = sets.selectExpr("set_id", "size", "n_rare", "prefix").filter(
        "n_rare < size(prefix)" if common else "true"
    )
    # Also add a small set to the posting lists if it could be similar to a large set.
    elements = sets.filter(
        F.col("size") >= ceil(threshold * (boundary + 1))
    ).selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, signature)", "1 AS weight"
    )
    subsets = (
        sets.filter(F.col("size") <= boundary)
        .selectExpr("*", "posexplode(slice(prefix, 2, size)) AS (skipped, second)")
        .selectExpr(
            "* EXCEPT (prefix)",
            "posexplode(slice(prefix, 1, skipped + 1)) AS (place, first)",
        )
        .selectExpr(
            "* EXCEPT (first, second)",
            "xxhash64(first, second) AS signature",
            "2 AS weight",
        )
    )
    max_match_size = (
        f"(size - skipped) * {numerator + denominator}L div {numerator} - size"
    )
    return (
        subsets.unionByName(
            elements.withColumn("skipped", F.expr("greatest(place - 1, 0)"))
        )
        .filter("place >= n_rare" if common else "place < n_rare")
        .selectExpr(
            "signature", "size", "set_id", "weight", f"{max_match_size} AS reach"
        )
    )


def _scan_posting_lists(postings: DataFrame) -> DataFrame:
    """Scan each posting list by ascending size, starting a new ``cell`` when a set exceeds every earlier ``reach``."""
    window_spec = "OVER (PARTITION BY signature ORDER BY size, set_id ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    return postings.selectExpr(
        "*",
        f"if(max(reach) {window_spec.format('1 PRECEDING')} >= size, NULL, set_id) AS opened",
    ).selectExpr(
        "* EXCEPT (reach, opened)",
        f"last(opened, true) {window_spec.format('CURRENT ROW')} AS cell",
    )


def _rare_signature_hits(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return one row for each rare signature that assigns a set to another set's cell."""
    return _scan_posting_lists(
        _generate_signatures(sets, threshold, boundary, common=False)
    ).filter("set_id != cell")


def _prune_chance_candidates(hits: DataFrame) -> DataFrame:
    """Prune candidates that share only one element with any other set, as unrelated texts do by chance."""
    cell_window = "PARTITION BY signature, cell ORDER BY set_id ROWS BETWEEN"
    is_oversized = f"count(*) OVER ({cell_window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) > {COUNTED_GUESTS}"
    preceding_ids = f"collect_list(set_id) OVER ({cell_window} {COUNTED_GUESTS} PRECEDING AND 1 PRECEDING)"
    # Candidates in an oversized cell must stay in that cell, because their co-occurrences were not counted.
    cell_expr = "nvl(min(cell) FILTER (WHERE is_full), min(cell))"
    return (
        hits.selectExpr(
            "*", f"{is_oversized} AS is_full", f"{preceding_ids} AS earlier"
        )
        .selectExpr(
            "*",
            "explode(if(is_full, array(cell), array_append(earlier, cell))) AS other",
        )
        .groupBy(
            F.least("set_id", "other").alias("low"),
            F.greatest("set_id", "other").alias("high"),
        )
        .agg(
            F.expr(f"{cell_expr} AS cell"),
            F.expr("bool_or(is_full) OR sum(weight) >= 2 AS is_confirmed"),
        )
        .filter("is_confirmed")
        .selectExpr("explode(array(low, high)) AS set_id", "cell")
    )


def _common_signature_candidates(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Assign cells by common signature. A posting list may cover much of the corpus, so scan one entry per size."""
    postings = _generate_signatures(sets, threshold, boundary, common=True)
    by_size = postings.groupBy("signature", "size").agg(
        F.min("set_id").alias("set_id"), F.max("reach").alias("reach")
    )
    cells = materialize(_scan_posting_lists(by_size).drop("set_id"))
    return lookup_join(postings, cells, ["signature", "size"], "inner").select(
        "set_id", "cell"
    )


def assign_candidate_cells(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return the distinct (``set_id``, ``cell``) assignments, excluding each set's own cell.

    ``sets`` must hold deduplicated sets with a unique ``set_id``, plus ``size``, ``prefix`` and ``n_rare``. For any
    two similar sets, either both are assigned to the same cell or one is assigned to the other's cell.
    """
    candidates = _prune_chance_candidates(
        _rare_signature_hits(sets, threshold, boundary)
    ).union(_common_signature_candidates(sets, threshold, boundary))
    return candidates.filter("set_id != cell").distinct()


def min_cost_boundary(
    sets_by_size: dict[int, int],
    candidates_by_size: dict[int, int],
    threshold: Fraction,
) -> int:
    """Return the lowest-cost boundary, given the set counts and posting list candidate counts by size."""

    def estimate_cost(boundary: int) -> int:
        total = 0
        for size, n_sets in sets_by_size.items():
            prefix_length = min(size, size - ceil(threshold * size) + 2)
            if size <= boundary:
                total += n_sets * comb(prefix_length, 2)
            if size >= threshold * (boundary + 1):
                total += (
                    n_sets * prefix_length
                    + _CANDIDATE_COST * candidates_by_size.get(size, 0)
                )
        return total

    return min(range(_MAX_BOUNDARY + 1), key=estimate_cost)


def choose_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Choose the boundary by comparing measured posting list cost with subset cost for all potentially small sets."""
    sets = sets.filter(F.col("size") <= _MAX_BOUNDARY)
    candidates = _rare_signature_hits(sets, threshold, boundary=0)
    sets_by_size, candidates_by_size = (
        dict(df.groupBy("size").count().collect()) for df in (sets, candidates)
    )
    return min_cost_boundary(sets_by_size, candidates_by_size, threshold)
