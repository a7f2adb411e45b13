"""Distributed connected components. The graph does not need to fit in a single task or process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.steps import materialise


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given (`node`, `partner`) edges, map each non-root `node` to its root, the smallest node in its component.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees to their roots, so
    the number of iterations is logarithmic even for a long chain.
    """
    edges = _canonicalise_edges(raw_edges)
    components = edges.limit(0).toDF("node", "component")
    while not edges.isEmpty():
        roots = _find_roots(
            materialise(edges.groupBy("node").agg(F.min("partner").alias("component")))
        )
        components = materialise(
            relabel(components, "component", roots).unionByName(roots)
        )
        edges = _canonicalise_edges(
            relabel(relabel(edges, "node", roots), "partner", roots)
        )
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in a column with their component IDs, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .select(df.columns)
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "partner").alias("node"), F.least(
        "node", "partner"
    ).alias("partner")
    return materialise(
        edges.filter(F.col("node") != F.col("partner")).select(*endpoints).distinct()
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    while not parents.join(
        parents.select(F.col("node").alias("component")), "component", "left_semi"
    ).isEmpty():
        parents = materialise(relabel(parents, "component", parents))
    return parents
