"""Exact edit-distance matching using equi-joins. Distances are measured in code points over the full text."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import IterationState, materialize

_HOPS_PER_PASS = 4


def fuzzy_join(texts: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    """Join rows whose ``text`` and ``candidate`` are at most ``max_edits`` edits apart, adding the ``distance``.

    Each candidate is split into ``max_edits + 1`` segments, so any matching text must contain one of them unchanged
    at one of a few positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only pairs that share such a
    segment are compared. The result is not deduplicated: a pair is returned once per shared segment.
    """
    num_segments = max_edits + 1
    start = f"size * piece_no DIV {num_segments}"
    width = f"size * (piece_no + 1) DIV {num_segments} - {start}"
    segments = candidates.selectExpr(
        "*",
        "length(candidate) AS size",
        f"explode(sequence(0, {max_edits})) AS piece_no",
    )
    segments = segments.withColumn(
        "piece", F.expr(f"substring(candidate, {start} + 1, {width})")
    )

    # At least one unchanged segment has at most segment_index edits before it and the remaining edits after it.
    alignments = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    )
    probes = (
        texts.selectExpr(
            "*", f"inline(array({alignments})) AS (growth, piece_no, shift)"
        )
        .withColumn("size", F.expr("length(text) - growth"))
        .withColumn("piece", F.expr(f"substring(text, {start} + shift + 1, {width})"))
    )
    return (
        lookup_join(
            probes, materialize(segments), ["size", "piece_no", "piece"], "inner"
        )
        .select(
            *texts.columns,
            *candidates.columns,
            F.expr(f"levenshtein(text, candidate, {max_edits}) AS distance"),
        )
        .filter("distance >= 0")
    )


def _one_edit_patterns(df: DataFrame) -> DataFrame:
    """Explode each ``text`` into wildcard patterns (``place``, ``rest``), one per deletion or insertion position.

    Two distinct texts share a pattern if and only if their edit distance is 1.
    """
    return df.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS slot"
    ).selectExpr(
        "* EXCEPT (slot)",
        "slot DIV 2 AS place",
        "if(slot % 2 = 0, text, overlay(text, '', slot DIV 2 + 1, 1)) AS rest",
    )


def _expand_frontier(
    frontier: DataFrame, unvisited: DataFrame, hops: range
) -> DataFrame:
    """Expand ``frontier`` over the given ``hops`` and return the ``unvisited`` texts reached.

    Each hop propagates labels from texts to their patterns and back. Window partitions stay small: a pattern is
    shared by at most one text per code point, and a text has two patterns per code point.
    """
    pattern_window = "OVER (PARTITION BY place, rest)"
    edges = (
        _one_edit_patterns(frontier.unionByName(unvisited))
        .withColumn("sharers", F.expr(f"count(*) {pattern_window}"))
        .filter("sharers > 1")
    )
    for hop in hops:
        neighbor_labels = (
            f"flatten(collect_set(if(hops = {hop - 1}, labels, NULL)) {pattern_window})"
        )
        edges = (
            edges.withColumn("offered", F.expr(neighbor_labels))
            .withColumn(
                "found",
                F.expr(
                    "array_distinct(flatten(collect_set(offered) OVER (PARTITION BY text)))"
                ),
            )
            .selectExpr(
                *("text", "place", "rest"),
                f"if(hops IS NULL AND size(found) > 0, {hop}, hops) AS hops",
                "if(hops IS NULL, found, labels) AS labels",
            )
        )
    return (
        edges.filter(f"hops >= {hops.start}")
        .selectExpr("text", "hops", "sort_array(labels) AS labels")
        .distinct()
    )


def _next_state(
    state: DataFrame, frontier: DataFrame, hops: range, longest_seed: int
) -> DataFrame:
    # An edit adds at most one code point, so longer texts are unreachable until a later iteration.
    unvisited = state.filter(
        f"hops IS NULL AND length(text) <= {longest_seed + hops[-1]}"
    ).select(*frontier.columns)
    reached = _expand_frontier(frontier, unvisited, hops).toDF(
        "text", "new_hops", "new_labels"
    )
    updates = {name: F.coalesce(name, f"new_{name}") for name in ("hops", "labels")}
    return (
        state.join(reached, "text", "left").withColumns(updates).select(*state.columns)
    )


def propagate_labels(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Search breadth-first from ``seeds`` (``text``, ``label``) through distinct non-seed ``texts``, one edit per hop.

    Adds to ``texts`` the minimum ``hops`` from any seed and the ``labels`` of the nearest seeds; both are null
    for unreachable texts. Labels propagate through shared patterns, so pairs of texts are never enumerated.
    """
    longest_seed = seeds.selectExpr("coalesce(max(length(text)), 0)").first()[0]
    frontier = seeds.groupBy("text").agg(
        F.expr("0 AS hops"), F.expr("collect_set(label) AS labels")
    )
    checkpoints = IterationState(texts.sparkSession)
    state = checkpoints.store(
        lambda: texts.selectExpr(
            "*", "int(NULL) AS hops", "CAST(NULL AS ARRAY<STRING>) AS labels"
        )
    )
    for first_hop in count(1, _HOPS_PER_PASS):
        hops = range(first_hop, first_hop + _HOPS_PER_PASS)
        state = checkpoints.store(
            partial(_next_state, state, frontier, hops, longest_seed)
        )
        frontier = state.filter(f"hops = {hops[-1]}").select(*frontier.columns)
        if frontier.isEmpty():
            return state
