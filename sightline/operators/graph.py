"""Connected components of listings linked by shared contact values.

Listings and contact values form a bipartite graph (listing -- value), so a value shared
by many listings is one hub node rather than all pairs of its listings. Components are found
by min-label propagation: every value takes the smallest label of its listings, every
listing the smallest label of its values, and then every listing jumps to its label's
label (pointer jumping, so long chains settle in a logarithmic number of rounds), until
nothing changes. Each round is a few aggregates and joins; lineage is cut every round with
``checkpoint()`` so that a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.tables import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every node of the bipartite graph ``edges(node, hub)`` with its component minimum.

    Returns ``node, label`` where ``label`` is the smallest ``node`` in its component. Runs
    until the labels settle; ``max_rounds`` (if given) turns a run that has not settled by
    then into an error rather than a partial answer.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("node", "hub").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        hub_labels = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        proposed = edges.join(hub_labels, "hub").groupBy("node").agg(F.min("hub_label").alias("new_label"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("new_label", "label")).alias("label")
        )
        # Pointer jumping: a node takes its label's label when that is smaller.
        via = stepped.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        updated = (
            stepped.join(via, "label", "left")
            .select("node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return updated
        labels = updated
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
