"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tablewright.operators.hierarchy import find_roots
from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize, materialize_with_counts


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID in its ``component``. ``edges_df`` has one column per endpoint.

    The smallest node of each component is omitted from the result.

    Each iteration links every node to its smallest neighbour with a lower ID, then contracts the resulting trees to
    their roots. Every two iterations at least halve the number of non-isolated nodes, regardless of graph diameter.
    """
    edges_df, edge_count = _materialize_distinct_edges(edges_df.toDF("low", "high"))
    contractions: list[DataFrame] = []
    while edge_count:
        parents_df = edges_df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots_df = find_roots(parents_df).select("node", col("top").alias("component"))
        contractions.append(roots_df)
        edges_df, edge_count = _materialize_distinct_edges(
            _relabel(_relabel(edges_df, "low", roots_df), "high", roots_df)
        )

    labels_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for contraction_df in reversed(contractions):
        labels_df = materialize(
            _relabel(contraction_df, "component", labels_df).unionByName(labels_df)
        )
    return labels_df


def _materialize_distinct_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    canonical_df = edges_df.filter("low != high").selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    materialized_df, (edge_count,) = materialize_with_counts(
        canonical_df.distinct(), lit(True)
    )
    return materialized_df, edge_count


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    labelled_df = lookup_join(df, labels_df.toDF(column, "_label"), [column], "left")
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
