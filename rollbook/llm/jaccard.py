"""Exact document self-join on the Jaccard similarity of word shingles.

1. `shingles` reduces each document to a fingerprint and a short prefix. Identical sets are deduplicated.
2. `set_candidates` assigns potentially similar sets to the same cell, using subset enumeration for small sets and
   posting lists for large ones.
3. `set_tiles` compares the full sets within each cell, in tiles of bounded size.
4. `components` groups the matches into connected components.

There is no sampling or candidate limit, so every link is found, barring a 64-bit shingle hash collision.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import set_candidates, set_tiles
from rollbook.llm.components import connected_components
from rollbook.llm.documents import document_key, unique_column_name, sanitized_text
from rollbook.llm.shingles import profile_sets, shingles_column
from rollbook.operators.joins import lookup_join
from rollbook.session import changed_settings
from rollbook.sources.scratch import materialize, materialize_result

# Every step materializes its output, so its shuffle files can be cleaned up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint`` with a ``set_id``, profile, ``copies`` count and ``first`` document."""
    return (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.expr("min(row_id) AS set_id"),
            *(F.any_value(name).alias(name) for name in ("size", "prefix", "n_rare")),
            F.expr("count(*) AS copies"),
            F.expr("min(struct(doc_key.doc_id IS NULL AS lacks_id, doc_key)) AS first"),
        )
    )


def _get_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return the candidate sets with their cell assignments and full shingle arrays."""
    assignments = set_candidates.assign_candidate_cells(sets, threshold, boundary)
    assignments = materialize(assignments.join(sets.select("set_id", "size"), "set_id"))
    plan = set_tiles.plan_cells(assignments).join(
        sets.select("set_id", "copies", "first.doc_key"), "set_id"
    )
    # The cell plan grows with the corpus, so it is not broadcast. A shuffle hash join avoids sorting the texts.
    members = (
        texts.join(materialize(plan).hint("shuffle_hash"), "doc_key")
        .drop("doc_key")
        .dropDuplicates(["set_id"])
    )
    return members.withColumn("shingles", shingles_column(F.col("text"), width)).drop(
        "text"
    )


def _assign_groups(
    profiles: DataFrame, sets: DataFrame, matches: DataFrame
) -> DataFrame:
    roots = connected_components(matches.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = matches.groupBy("set_id").agg(F.expr("sum(n_links) AS n_links"))
    sets = materialize(
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "nvl(root, set_id) AS root",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    leaders = sets.groupBy("root").agg(F.expr("min(first).doc_key AS leader"))
    set_groups = lookup_join(sets, leaders, ["root"]).select(
        "fingerprint", "n_links", "leader"
    )
    return lookup_join(
        profiles.select("doc_key", "size", "fingerprint"), set_groups, ["fingerprint"]
    ).selectExpr(
        "doc_key.doc_id",
        "bigint(size) AS n_shingles",
        "nvl(leader, doc_key).doc_id AS component_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(leader, doc_key) = doc_key AS is_first",
        "doc_key",
    )


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Link and group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words is one shingle; a null
    or blank text has no shingles and no links. Returns one row per row of ``docs``:

    - ``doc_id``, ``doc_key`` (see `document_key`) and ``n_shingles``.
    - ``n_links``: the number of other rows linked to this one, including duplicate rows. Counting compares all
      distinct near duplicates pairwise; set ``count_links=False`` to skip that work and omit the column.
    - ``component_id``: the smallest id in the connected component; null only if all its ids are null.
    - ``is_first``: whether this is the document with that id. Ties are broken by a hash of the text.

    Sets with at most ``boundary`` shingles are treated as small. By default, a cost model chooses the boundary.
    """
    if width < 1 or not 0.5 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold over 0.5 and at most 1"
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("doc_key"), sanitized_text().alias("text"))

    def compute_groups() -> DataFrame:
        profiles = materialize(
            profile_sets(texts, width, ratio).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
        sets = materialize(_deduplicate_sets(profiles))
        size_boundary = (
            set_candidates.choose_boundary(sets, ratio)
            if boundary is None
            else boundary
        )
        get_candidates = partial(
            _get_candidate_sets, texts, sets, width, ratio, size_boundary
        )
        compare = set_tiles.count_links if count_links else set_tiles.connect
        groups = _assign_groups(
            profiles,
            sets,
            materialize_result(spark, lambda: compare(get_candidates(), ratio)),
        )
        return groups if count_links else groups.drop("n_links")

    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate rows and keep only the document with the smallest id in each group from `similarity_groups`."""
    key = unique_column_name(docs, "doc_key")
    groups = similarity_groups(docs, width, threshold, count_links=False)
    duplicates = groups.filter("NOT is_first").select(F.col("doc_key").alias(key))
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(duplicates, key, "left_anti")
        .drop(key)
    )
