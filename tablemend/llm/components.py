"""Connected components of a graph of any size, by local contraction (Łącki, Mirrokni and Włodarczyk 2018).

In each round every node takes the minimum random label within two hops, and nodes with the same label are merged. The
graph shrinks by a constant factor, so even a long chain takes only a logarithmic number of rounds. Minima are
aggregated before each shuffle and the edges of high-degree nodes are salted, so no component has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.plans.lookup import TableSize, lookup_join, estimate_table_size
from tablemend.sources.storage import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component id ``(round, name)`` of each 64-bit ``node`` with an edge ``(a, b)`` to another node."""
    rounds: list[tuple[DataFrame, TableSize]] = []
    edges = _materialize_symmetric_edges(edges)
    while (size := estimate_table_size(edges)).n_rows:
        # Every node has an edge, so the edge table's size is an upper bound for any table with one row per node.
        labels = _min_label_within_two_hops(edges, len(rounds), size)
        rounds.append((labels, size))
        for endpoint in ("a", "b"):
            labelled_edges = lookup_join(
                edges,
                labels.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
                size,
            )
            edges = labelled_edges.withColumnRenamed("name", f"new_{endpoint}")
        edges = _materialize_symmetric_edges(
            edges.selectExpr("new_a AS a", "new_b AS b")
        )

    components = edges.selectExpr("a AS node", "0 AS round", "b AS name").limit(0)
    for round_idx, (labels, size) in reversed(list(enumerate(rounds))):
        later_components = components.toDF("name", "last_round", "last_name")
        component_exprs = [
            f"coalesce(last_round, {round_idx}) AS round",
            "coalesce(last_name, name) AS name",
        ]
        components = checkpoint(
            lookup_join(labels, later_components, ["name"], size=size).selectExpr(
                "node", *component_exprs
            )
        )
    return components


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Stage the distinct edges in both directions, dropping self-loops.

    A checkpoint would keep the optimizer's size estimate, whose digit count multiplies with every round's joins.
    """
    symmetric_edges = edges.filter("a != b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    return stage(symmetric_edges.distinct(), "links")


def _min_label_within_two_hops(
    edges: DataFrame, seed: int, size: TableSize
) -> DataFrame:
    """Label each node with the minimum node hash within two hops.

    XXH64 is a bijection on 64-bit integers, so the hashes of different nodes never collide.
    """
    min_endpoint_hash = F.least(
        F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b")
    )
    one_hop_labels = edges.groupBy("a").agg(F.min(min_endpoint_hash).alias("name"))
    propagated_labels = lookup_join(edges, one_hop_labels, ["a"], "inner", size)
    return checkpoint(
        propagated_labels.groupBy(F.col("b").alias("node")).agg(
            F.min("name").alias("name")
        )
    )
