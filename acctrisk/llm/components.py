"""Connected components of a document graph, using connect, shortcut and alter steps (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from acctrisk.llm.corpus import staged
from acctrisk.operators.joins import lookup


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``doc_id`` to a smaller ``root`` until each points to the minimum id in its component.

    The minimum id itself has no output row. Edges that already form such stars take one iteration, and a long chain
    takes roughly O(log n) iterations.
    """
    doc_id, root = col("doc_id"), col("root")
    while True:
        edges = staged(edges.filter(doc_id != root).distinct())
        # A node is unresolved if it has several roots, or has one and is itself a root. Its parent is its minimum root.
        endpoints = edges.select("doc_id", "root").union(
            edges.select("root", lit(None))
        )
        is_unresolved = (count("root") > 0) & (count("*") > 1)
        parents = staged(
            endpoints.groupBy("doc_id")
            .agg(when(is_unresolved, F.min("root")).alias("parent"))
            .dropna()
        )
        if parents.isEmpty():
            return edges
        edges = lookup(
            lookup(edges, parents, "doc_id", "left"),
            parents.toDF("root", "above"),
            "root",
            "left",
        )
        # Shortcut each parent edge to the grandparent. For any other edge, replace both endpoints with their parents.
        src = when(col("parent") < root, col("parent")).otherwise(doc_id)
        dst = coalesce("above", root)
        edges = edges.select(
            greatest(src, dst).alias("doc_id"), least(src, dst).alias("root")
        )
