"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup
from cartilha.sources.scratch import Scratch, materialize

LINKS_PER_TASK = 200_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every non-isolated `node` with the minimum node id in its `component`.

    `links` is a two-column edge list; direction and duplicates are ignored. Each iteration merges
    every node into the node within two hops that ranks first in a new pseudo-random order. This
    removes a constant fraction of the nodes on average, so even a long path takes O(log n)
    iterations, each on a smaller graph. A star graph takes one iteration.
    """
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.keep(_normalise_edges(links.toDF("a", "b")))
        contractions = []
        # Reduce the number of tasks as the graph shrinks.
        while num_tasks := math.ceil(edges.count() / links_per_task):
            edges = edges.coalesce(num_tasks)
            contractions.append(
                scratch.keep(_choose_leaders(edges, seed=len(contractions))).coalesce(
                    num_tasks
                )
            )
            for endpoint in ("a", "b"):
                edges = _relabel_nodes(edges, endpoint, contractions[-1])
            edges = scratch.keep(_normalise_edges(edges))

        labels = (
            contractions.pop()
            if contractions
            else edges.toDF("node", "leader").limit(0)
        )
        for contraction in reversed(contractions):
            labels = _relabel_nodes(contraction, "leader", labels)
        component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
        return materialize(lookup(labels, component_ids, ["leader"]).drop("leader"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_leader(candidates: DataFrame) -> DataFrame:
        leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
        return candidates.groupBy("node").agg(leader.alias("leader"))

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_leaders = select_min_hash_leader(
        adjacency.select(
            "node", F.explode(F.array("node", "neighbour")).alias("leader")
        )
    )
    return select_min_hash_leader(
        lookup(adjacency, one_hop_leaders.toDF("neighbour", "leader"), ["neighbour"])
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
