"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilkit.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for edges ``a``, ``b``.

    Labels spread to neighbours, then each node takes over its label's label,
    so long chains halve every round. Every round is written to the shared
    folder; nodes and edges never reach the driver.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        spread = written(labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), (F.col("near") < F.col("label")).alias("moved")),
            "labels")
        if not spread.filter("moved").head(1):
            return labels
        above = spread.select(F.col("node").alias("label"), F.col("label").alias("above"))
        labels = written(spread.drop("moved").join(above, "label").select(
            "node", F.col("above").alias("label")), "labels")
