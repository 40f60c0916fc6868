"""Resolve chains of edges to their terminal nodes by pointer jumping."""

from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators import limits
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import IterationState

# One jump per iteration doubles a pointer's reach. Broadcast joins are cheap enough to justify several jumps.
_BROADCAST_JUMPS = 7


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    lookup = pointers.selectExpr("node AS via", "struct(target, hops, ended) AS next")
    active = pointers.filter("NOT ended")
    is_small = limits.can_broadcast(lookup)
    for _ in range(_BROADCAST_JUMPS if is_small else 1):
        probes = active.selectExpr("*", "target AS via")
        joined = (
            probes.join(lookup.hint("broadcast"), "via", "left")
            if is_small
            else lookup_join(probes, lookup, ["via"])
        )
        active = joined.selectExpr(
            "node",
            "coalesce(next.target, target) AS target",
            "hops + coalesce(next.hops, 0) AS hops",
            "coalesce(next.ended, true) AS ended",
        )
    return active.unionByName(pointers.filter("ended")).hint("rebalance")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``target``), one per node, to the first target with no outgoing edge.

    Returns ``node``, its terminal ``target`` and the ``hops`` to it. The last two are null for a node that is in
    or leads into a cycle. The number of iterations is logarithmic in the length of the longest chain.
    """
    checkpoints = IterationState(edges.sparkSession)
    pointers = checkpoints.store(
        lambda: edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    active_count = pointers.count()
    previous_count = None
    # Each iteration resolves at least the active node nearest a terminal, so if the count stalls, none is resolvable.
    while active_count not in (0, previous_count):
        pointers = checkpoints.store(partial(_jump_pointers, pointers))
        active_count, previous_count = (
            pointers.filter("NOT ended").count(),
            active_count,
        )
    return pointers.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )
