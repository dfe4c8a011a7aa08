"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of topology, so long chains take O(log n)
iterations. High-degree nodes are only aggregated or looked up; their neighbours are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.operators.joins import lookup_join
from merchflow.storage.scratch import ScratchSpace, materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, given edges as two bigint columns."""
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings, edges, edges_remaining = [], scratch.keep(edges.toDF("a", "b")), True
        while edges_remaining:
            # Use each seed twice: one pass moves a hub's edges to its min-hash neighbour, the next contracts them.
            mappings.append(
                scratch.keep(_elect_leaders(edges, seed=len(mappings) // 2))
            )
            edges, edges_remaining = scratch.keep_counting(
                _contract_edges(edges, mappings[-1])
            )

        labels = mappings.pop().withColumnRenamed("leader", "component")
        while mappings:
            propagated = lookup_join(
                mappings.pop(),
                labels.withColumnRenamed("node", "leader"),
                ["leader"],
                "left",
            )
            labels = propagated.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialise(labels)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64(F.lit(seed), "a")
    hash_b = F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.select(
            F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
        )
        .where("a < b")
        .distinct()
    )
