"""Connected components of an edge list by alternating small-star and large-star steps.

Every edge is kept as ``(hi, lo)`` with ``hi > lo``.  A small-star step links a
node and all its smaller neighbours to the smallest of them; a large-star step
links a node to the smallest neighbour of its own neighbour.  Both keep the
components intact, and together they turn any shape, long chains included, into
stars around each component's smallest node in a number of rounds that grows
with the logarithm of the input.  Each round is one aggregation and one join
over the shrinking edge list and is written to the shared folder; only the
newest round stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.staging import Staging


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    # the edge to the smallest neighbour stays, each other one links that neighbour to it
    return (edges.join(smallest, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                    F.col("m").alias("lo")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    parent = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("up"))
    return (edges.join(parent, edges["lo"] == parent["node"], "left")
            .select("hi", F.coalesce("up", "lo").alias("lo")).distinct())


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``component`` is the smallest node reachable.  Self-loops and NULL ends
    are dropped; direction and repeated edges do not matter.
    """
    stage = Staging(edges.sparkSession, "components")
    a, b = F.col(src), F.col(dst)
    current = stage.keep(edges.where(a != b).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    digest = None
    while True:
        row = current.agg(F.count(F.lit(1)).alias("n"),
                          F.bit_xor(F.xxhash64("hi", "lo")).alias("x"),
                          F.bit_xor(F.xxhash64("lo", "hi")).alias("y")).first()
        if row["n"] == 0 or row == digest:
            break
        digest = row
        current = stage.keep(_large_star(_small_star(current)))
        stage.drop_before_last()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, component_size)`` for every node named by an edge.

    Self-loops keep their node (as a component of its own if nothing else
    links it); direction is ignored; NULL endpoints are dropped.
    """
    ends = edges.select(src, dst).where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    labels = component_labels(ends, src, dst)
    nodes = ends.select(F.explode(F.array(src, dst)).alias("node")).distinct()
    labelled = (nodes.join(labels, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")
