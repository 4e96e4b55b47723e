"""Connected components of a graph given as an edge table.

The graph is contracted round by round.  In a round every node points to its
smallest neighbour; pointers are then followed (each step doubles the distance)
until all of them end in a root, and the roots become the nodes of the next
round's graph.  Every node that still has an edge merges with another one, so
the number of nodes at least halves per round however long the chains are, and
no limit on rounds is needed.

Nothing is gathered on the driver.  Each table a round joins is read back from
the checkpoint folder, which leaves both join inputs as plain shuffles: adaptive
execution can then split the partition of a hub that most nodes point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.session import checkpointed


def _roots(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` with the end of its pointers."""
    both = edges.union(edges.select("b", "a"))
    pointers = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
    # Two nodes can name each other; the smaller one becomes a root.
    settled = False
    first = True
    while not settled:
        ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = pointers.join(ahead, "root")
        if first:
            mutual = (F.col("next") == F.col("node")) & (F.col("node") < F.col("root"))
            target = F.when(mutual, F.col("node")).otherwise(F.col("root"))
            pointers = checkpointed(step.select("node", target.alias("root")))
            first = False
            continue
        moved = checkpointed(step.select("node", F.col("next").alias("root"),
                                         (F.col("next") != F.col("root")).alias("moved")))
        settled = moved.where("moved").isEmpty()
        pointers = moved.drop("moved")
    return pointers


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has two columns of one orderable type, in any order and with any
    repeats; ``component`` is the smallest node reachable.  Edges with a null
    end and loops are ignored; without edges the result is empty."""
    a, b = edges.columns
    live = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    live = checkpointed(live.distinct())
    labels = None
    while labels is None or not live.isEmpty():
        roots = _roots(live)
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = checkpointed(labels.join(onward, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")))
        of_a = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        live = checkpointed(live.join(of_a, "a").join(of_b, "b").where(F.col("ra") != F.col("rb")).select(
            F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    smallest = checkpointed(labels.groupBy("root").agg(F.min("node").alias("component")))
    return labels.join(smallest, "root").select("node", "component")
