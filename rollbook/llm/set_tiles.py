"""Exact all-pairs set comparison within a cell. Large cells are split into blocks, and each block pair is a tile.

A tile emits one row per set rather than per pair: the set's link count within the tile, and the smallest set id
in its connected component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize

# Target number of sets per block. Blocks hold fewer sets when their total element count would exceed the limit.
BLOCK_SETS = 1024
_BLOCK_ELEMENTS = 2**19

# Use smaller blocks until a cell has this many, so that there are enough tiles for good parallelism.
_SPREAD_BLOCKS = 32
_SPREAD_BLOCK_SETS = 100

# Probe blocks are this many times smaller: only one is compared with the rest, so extra blocks add no replication.
_PROBES_PER_BLOCK = 4

# Maximum number of entries of the set-element incidence matrix held in memory at once.
_MAX_MATRIX_ENTRIES = 2**22

_TILE_RESULT_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def plan_cells(assignments: DataFrame) -> DataFrame:
    """Return the ``cells`` of each ``set_id``, with their ``blocks`` counts, given distinct set-to-cell assignments."""
    block_fraction = f"least(greatest(size / {_BLOCK_ELEMENTS}, 1 / {BLOCK_SETS}), 0.5)"
    n_blocks = f"greatest(sum({block_fraction}), least(count(*) / {_SPREAD_BLOCK_SETS}, {_SPREAD_BLOCKS}))"
    cells = materialize(
        assignments.groupBy("cell").agg(F.expr(f"int(ceil({n_blocks})) AS blocks"))
    )
    pivots = cells.withColumn("set_id", F.col("cell"))
    members = lookup_join(
        assignments.drop("size"), cells, ["cell"], "inner"
    ).unionByName(pivots)
    # The collected list is bounded by the set's number of signatures.
    return members.groupBy("set_id").agg(
        F.expr("collect_list(struct(cell, blocks)) AS cells")
    )


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Not valid for self-pairs."""
    sets = sets.combine_chunks()
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = sets.value_parent_indices().to_numpy()[order]
    is_repeat = np.zeros(len(elements) + 1, bool)
    is_repeat[1:-1] = elements[1:] == elements[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_ENTRIES // len(sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("set_id")
    ids, sizes, copies, block = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlap = _intersection_sizes(tile["shingles"], left, right)
    is_similar = (
        overlap * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlap) * threshold.numerator
    )
    # A pair can occur in several cells. Link it only in the first to avoid double counting.
    is_first_shared_cell = _intersection_sizes(tile["earlier_cells"], left, right) == 0
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        is_similar & is_first_shared_cell & (left[:, None] != right)
    )
    adjacency |= adjacency.T
    result = pa.table(
        [ids, ids[_find_component_roots(adjacency)], adjacency @ copies],
        _TILE_RESULT_SCHEMA,
    )
    return result.filter(adjacency.any(axis=1))


def _explode_cells(members: DataFrame) -> DataFrame:
    """Return one row per (set, cell) pair."""
    return members.selectExpr("*", "inline(cells)").selectExpr(
        "* EXCEPT (cells)",
        "size(shingles) AS size",
        "filter(cells.cell, other -> other < cell) AS earlier_cells",
    )


def _block_id_sql(n_blocks_column: str) -> str:
    return f"int(pmod(xxhash64(set_id), {n_blocks_column}))"


def _compare_blocks(
    exploded: DataFrame, block: str, other_blocks: str, threshold: Fraction
) -> DataFrame:
    """Replicate each set to the tiles that pair its ``block`` with ``other_blocks``, then compare within each tile."""
    tiles = (
        exploded.withColumn("block", F.expr(block))
        .selectExpr("*", f"explode({other_blocks}) AS other")
        .selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
        .groupBy("cell", "left_block", "right_block")
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "set_id long, root long, n_links long",
    )


def count_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Count links across all tiles of ``members`` (``set_id``, ``copies``, ``shingles``, ``cells``).

    Returns rows of ``set_id``, a ``root`` in the same component, and ``n_links``. A set's ``n_links`` values
    sum to the total ``copies`` of all other sets similar to it.
    """
    return _compare_blocks(
        _explode_cells(members),
        _block_id_sql("blocks"),
        "sequence(0, blocks - 1)",
        threshold,
    )


def connect(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Connect the same sets as `count_links`, at a cost linear in the size of a near-duplicate cluster.

    Each set is first compared with one small probe block of its cell, which connects most of such a cluster. The
    second pass skips pairs within the cell's largest component, so ``n_links`` is only a partial count.
    """
    exploded = materialize(_explode_cells(members)).withColumn(
        "probes", F.expr(f"(blocks - 1) * {_PROBES_PER_BLOCK} + 1")
    )
    probe_links = materialize(
        _compare_blocks(
            exploded,
            _block_id_sql("probes"),
            "sequence(0, if(block = 0, probes - 1, 0))",
            threshold,
        )
    )
    roots = connected_components(
        probe_links.select("set_id", "root")
    ).withColumnRenamed("node", "set_id")
    remaining = exploded.filter(f"{_block_id_sql('probes')} > 0").join(
        roots, "set_id", "left"
    )
    remaining = remaining.withColumn("root", F.nvl("root", "set_id"))

    component_sizes = remaining.groupBy("cell", "blocks", "root").count()
    outlier_blocks_sql = (
        "int(ceil(max(blocks) * (1 - max(count) / sum(count)))) AS stray_blocks"
    )
    cells = component_sizes.groupBy("cell").agg(
        F.expr("max_by(root, count) AS main"), F.expr(outlier_blocks_sql)
    )
    unresolved = lookup_join(
        remaining, materialize(cells.filter("stray_blocks > 0")), ["cell"], "inner"
    )
    block = f"if(root = main, {_block_id_sql('blocks')}, blocks + {_block_id_sql('stray_blocks')})"
    other_blocks = "sequence(if(root = main, blocks, 0), blocks + stray_blocks - 1)"
    return probe_links.union(
        _compare_blocks(unresolved, block, other_blocks, threshold)
    )
