"""Exact top-k inner-product search by histogram selection.

Queries and candidates are hash-partitioned into blocks. Each block pair is a tile that one task scores by matrix
multiplication. Instead of storing or sorting all scores, each query tracks an interval containing its k-th best
score. Each pass merges the tiles' histograms of that interval and narrows it to one bin; a final pass emits scores
in or above it. Between passes, a query's state is one DataFrame row, so nothing is collected or broadcast.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.llm.arrays import expand_run_lengths
from rollbook.sources.scratch import materialize, materialize_result

_BIN_BITS = 10
_MAX_SCORE = 2**63 - 1

# Number of scores per tile held in memory at once.
_SCORES_PER_BATCH = 2**20

_HISTOGRAM_SCHEMA = "query_id long, needed long, low long, high long, count long"
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[expand_run_lengths(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """For each batch of queries, yield its state, its exact scores and a mask that excludes self-matches."""
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    n_dims = min(left.shape[1], right.shape[1])
    # Matrix multiplication is much faster in float64 than in int64, and is exact as long as no sum exceeds 2**53.
    score_bound = (
        n_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    left = left[:, :n_dims].astype(dtype)
    right = right[:, :n_dims].astype(dtype)
    states = {
        name: queries[name].to_numpy() for name in ("query_id", "needed", "low", "high")
    }
    batch_size = _SCORES_PER_BATCH // max(len(candidates), 1 << _BIN_BITS) + 1
    for start in range(0, len(queries), batch_size):
        state = {
            name: values[start : start + batch_size] for name, values in states.items()
        }
        is_not_self = candidates["vec_id"].to_numpy() != state["query_id"][:, None]
        query_batch = left[start : start + batch_size]
        if (
            score_bound > _MAX_SCORE
            and (
                np.abs(query_batch.astype(np.float64) @ right.T)[is_not_self] >= 2**63
            ).any()
        ):
            raise OverflowError("an inner product does not fit 64 bits")
        yield state, (query_batch @ right.T).astype(np.int64), is_not_self


def _build_histograms(queries: pa.Table, candidates: pa.Table) -> Iterator[dict]:
    """Yield each query's score histogram, pruning bins below the tile's local top ``needed`` scores."""
    for state, scores, is_not_self in _score_batches(queries, candidates):
        # Unsigned offsets from the lower bound stay correct across the full 64-bit range.
        span = (state["high"] - state["low"]).view(np.uint64)
        shift = np.array(
            [max(0, int(value).bit_length() - _BIN_BITS) for value in span], np.uint64
        )
        offsets = (scores - state["low"][:, None]).view(np.uint64)
        flat_bins = (offsets >> shift[:, None]).view(np.int64) + (
            np.arange(len(span)) << _BIN_BITS
        )[:, None]
        counts = np.bincount(
            flat_bins[is_not_self & (offsets <= span[:, None])],
            minlength=len(span) << _BIN_BITS,
        )
        counts = counts.reshape(len(span), -1)
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_index, bin_index = np.nonzero(
            (counts > 0) & (n_above < state["needed"][:, None])
        )
        bin_start = bin_index.astype(np.uint64) << shift[query_index]
        bin_end = np.minimum(
            bin_start + ((np.uint64(1) << shift[query_index]) - np.uint64(1)),
            span[query_index],
        )
        yield {
            "query_id": state["query_id"][query_index],
            "needed": state["needed"][query_index],
            "low": state["low"][query_index] + bin_start.view(np.int64),
            "high": state["low"][query_index] + bin_end.view(np.int64),
            "count": counts[query_index, bin_index],
        }


def _select_top_candidates(queries: pa.Table, candidates: pa.Table) -> Iterator[dict]:
    """Yield all matches above the final interval and the ``needed`` with the smallest ids in it; the rest are ties."""
    candidates = candidates.sort_by("vec_id")
    for state, scores, is_not_self in _score_batches(queries, candidates):
        above = is_not_self & (scores > state["high"][:, None])
        inside = is_not_self & ~above & (scores >= state["low"][:, None])
        query_index, candidate_index = np.nonzero(
            above | inside & (inside.cumsum(axis=1) <= state["needed"][:, None])
        )
        yield {
            "query_id": state["query_id"][query_index],
            "vec_id": candidates["vec_id"].to_numpy()[candidate_index],
            "score": scores[query_index, candidate_index],
        }


def _narrow_score_intervals(histograms: DataFrame) -> DataFrame:
    """Narrow each query to the bin of its k-th best score (its lowest bin if it has fewer) and update ``needed``."""
    cumulative_count = "sum(count) OVER (PARTITION BY query_id ORDER BY low DESC)"
    return (
        histograms.groupBy("query_id", "needed", "low", "high")
        .agg(F.sum("count").alias("count"))
        .withColumn("needed", F.expr(f"needed - ({cumulative_count} - count)"))
        .filter("needed > 0")
        .groupBy("query_id")
        .agg(
            *(
                F.min_by(name, "low").alias(name)
                for name in ("needed", "low", "high", "count")
            )
        )
        .selectExpr("* EXCEPT (count)", "count <= needed OR low = high AS is_settled")
    )


def _prepare_vectors(vectors: DataFrame, id_column: str) -> tuple[DataFrame, Row]:
    """Materialize valid vectors deduplicated by id, with their count (``number``) and max L2 norm (``longest``)."""
    typed = vectors.selectExpr(
        f"bigint({id_column}) AS {id_column}", "cast(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter(
        f"{id_column} IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated = materialize(
        valid.groupBy(id_column).agg(F.max("vector").alias("vector"))
    )
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
    return (
        deduplicated,
        deduplicated.selectExpr(
            "count(*) AS number", f"coalesce(max({norm}), 0) AS longest"
        ).first(),
    )


def _replicate_to_tiles(
    df: DataFrame, id_column: str, side: tuple[str, int], other_side: tuple[str, int]
) -> DataFrame:
    """Hash each row to a block on its own side and replicate it for every block on the other side."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64({id_column}), {side[1]})) AS {side[0]}",
        f"explode(sequence(0, {other_side[1] - 1})) AS {other_side[0]}",
    )


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    queries, query_stats = _prepare_vectors(queries, "query_id")
    candidates, candidate_stats = _prepare_vectors(candidates, "vec_id")
    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The margin covers floating-point error.
    score_bound = min(
        int(query_stats.longest * candidate_stats.longest * (1 + 1e-9)) + 1, _MAX_SCORE
    )
    query_blocks = ("query_block", query_stats.number // block_rows + 1)
    candidate_blocks = ("candidate_block", candidate_stats.number // block_rows + 1)

    def map_tiles(
        states: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        arrow_schema = pa.schema(
            {field.split()[0]: pa.int64() for field in schema.split(",")}
        )

        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                map(pa.record_batch, func(left, right)), arrow_schema
            )

        left = _replicate_to_tiles(
            queries.join(states, "query_id"), "query_id", query_blocks, candidate_blocks
        )
        right = _replicate_to_tiles(
            candidates, "vec_id", candidate_blocks, query_blocks
        )
        tile_keys = ["query_block", "candidate_block"]
        return (
            left.groupBy(tile_keys)
            .cogroup(right.groupBy(tile_keys))
            .applyInArrow(process_tile, schema)
        )

    pending = queries.selectExpr(
        "query_id",
        f"{k}L AS needed",
        f"{-score_bound}L AS low",
        f"{score_bound}L AS high",
    )
    passes = []
    while not passes or not pending.isEmpty():
        passes.append(
            materialize(
                _narrow_score_intervals(
                    map_tiles(pending, _build_histograms, _HISTOGRAM_SCHEMA)
                )
            )
        )
        pending = passes[-1].filter("NOT is_settled")
    matches = map_tiles(
        reduce(DataFrame.union, passes).filter("is_settled"),
        _select_top_candidates,
        _MATCHES_SCHEMA,
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query, breaking ties by smaller id.

    ``queries`` has ``query_id`` and an integer ``vector``; ``candidates`` has ``vec_id`` and ``vector``. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The candidate with the query's own id is excluded.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Short or empty vectors are zero-padded. A score that overflows 64 bits fails the job instead
    of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return materialize_result(
        queries.sparkSession, lambda: _search(queries, candidates, k, block_rows)
    )


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of floor(scale * x) for each ``embedding`` whose components are all finite."""
    finite = embeddings.filter("forall(embedding, x -> abs(x) < double('inf'))")
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )
