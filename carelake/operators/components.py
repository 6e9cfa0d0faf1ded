"""Connected components of a bipartite graph, by minimum-label propagation with pointer jumping.

Every left node carries a label, the smallest left node known to share its
component.  Each round

1. hooks: finds, for every label, the smallest label that any node carrying it
   can see across one right node, and gives it to all nodes carrying the label;
2. jumps: replaces each label by the label of that label, which doubles the
   distance a label travels.

A chain of thousands of nodes settles in about a dozen rounds, whatever the
order of its ids, and the rounds run until nothing changes.  All grouping is
by minimum, which Spark combines before it shuffles, so a node with very many
neighbours costs no more than the others.  Each round's labels are written to
the shared folder and read back, which keeps the plan short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.sinks import store_work_table


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component (``left``, ``component``).

    ``edges`` holds one row per (left, right) link; repeats and NULLs are ignored.
    """
    e = store_work_table(edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
                         .select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "component-edges")
    labels = e.select("l").distinct().withColumn("label", F.col("l"))
    while True:
        seen = e.join(labels, "l").select("label", "r")
        nearest = seen.groupBy("r").agg(F.min("label").alias("nearest"))
        hooks = seen.join(nearest, "r").groupBy("label").agg(F.min("nearest").alias("hooked"))
        hooked = labels.join(hooks, "label").select("l", F.col("label").alias("old"), "hooked")
        targets = hooked.select(F.col("l").alias("hooked"), F.col("hooked").alias("jumped"))
        stored = store_work_table(
            hooked.join(targets, "hooked")
            .select("l", F.col("jumped").alias("label"), (F.col("jumped") < F.col("old")).alias("changed")),
            "component-labels")
        labels = stored.drop("changed")
        if stored.where("changed").isEmpty():
            return labels.select(F.col("l").alias(left), F.col("label").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``component_labels`` with the sizes of each component.

    Returns ``left``, ``component`` and, per left node, the component's
    distinct left and right node counts (``n_left``, ``n_right``).
    """
    labels = component_labels(edges, left, right)
    sizes_left = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_left"))
    sizes_right = (edges.where(F.col(right).isNotNull()).join(labels, left).select(right, "component").distinct()
                   .groupBy("component").agg(F.count(F.lit(1)).alias("n_right")))
    return (labels.join(sizes_left, "component").join(sizes_right, "component")
            .select(left, "component", "n_left", "n_right"))
