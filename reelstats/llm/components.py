"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Every linked id with the smallest id of its component: (id, component_id).

    Each round gives an id the smallest label among its neighbours and then that
    label's own label, so long chains shorten by half.  Rounds end when no label
    changes.  Labels are checkpointed in the shared folder after every round, which
    keeps the plan short and lets the work go on after an executor is lost.  Ids
    without links don't appear; repeated links and links to itself do no harm.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.array(F.struct(F.col(left).alias("id"), F.col(right).alias("other")),
                   F.struct(F.col(right).alias("id"), F.col(left).alias("other")))
    edges = links.select(F.inline(ends)).distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.min("other").alias("near"))
    labels = labels.select("id", F.least("id", "near").alias("component_id")).checkpoint()
    while True:
        offers = (
            edges.join(labels.withColumnRenamed("id", "other"), "other")
            .groupBy("id")
            .agg(F.min("component_id").alias("offer"))
        )
        nearer = labels.join(offers, "id").select(
            "id", F.col("component_id").alias("old"), F.least("component_id", "offer").alias("next")
        )
        heads = labels.select(F.col("id").alias("next"), F.col("component_id").alias("head"))
        step = nearer.join(heads, "next").select(
            "id", F.least("next", "head").alias("component_id"), (F.col("old") != F.least("next", "head")).alias("moved")
        ).checkpoint()
        labels = step.select("id", "component_id")
        if step.filter("moved").isEmpty():
            return labels
