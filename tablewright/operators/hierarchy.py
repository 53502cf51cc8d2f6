"""Traverse parent-child hierarchies of any depth, handling missing parents and cycles.

Following one edge per pass would take as many passes as the maximum depth. Instead, each node keeps a
pointer to an ancestor, and each pass advances it to that ancestor's own pointer (pointer jumping).
The number of passes is logarithmic in the depth, and each pass holds one row per node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize_with_counts
from tablewright.plans.sizing import can_broadcast


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Find the root of every node in ``parents_df``, which has one row per ``node`` with a nullable ``parent``.

    Returns ``node``, ``ending``, ``top`` and ``depth``, where ``ending`` is one of:

    - ``root``: ``top`` is the root node, ``depth`` edges away.
    - ``missing``: ``top`` is a dangling parent reference; the last existing node is ``depth`` edges away.
    - ``cycle``: the path enters a cycle; ``top`` and ``depth`` are null.
    """
    is_unresolved = col("ending").isNull()
    initial_df = parents_df.selectExpr(
        "node",
        "IF(parent IS NULL, 'root', NULL) AS ending",
        "coalesce(parent, node) AS top",
        "IF(parent IS NULL, 0L, 1L) AS depth",
    )
    paths_df, (unresolved_count,) = materialize_with_counts(initial_df, is_unresolved)
    resolved_dfs: list[DataFrame] = []
    while unresolved_count:
        pointers_df = reduce(DataFrame.union, resolved_dfs, paths_df).toDF(
            "via", "next_ending", "next_top", "next_depth"
        )
        resolved_dfs.append(paths_df.filter(~is_unresolved))
        paths_df = paths_df.filter(is_unresolved)
        for _ in range(jumps_per_pass(pointers_df)):
            paths_df = _jump_pointers(paths_df, pointers_df)
        paths_df, (remaining_count,) = materialize_with_counts(paths_df, is_unresolved)
        # Depths are contiguous, so if this pass resolves no paths, later passes cannot resolve any either.
        unresolved_count = 0 if remaining_count == unresolved_count else remaining_count

    return reduce(DataFrame.union, resolved_dfs, paths_df).selectExpr(
        "node",
        "coalesce(ending, 'cycle') AS ending",
        "IF(ending IS NULL, NULL, top) AS top",
        "IF(ending IS NULL, NULL, depth) AS depth",
    )


def jumps_per_pass(pointers_df: DataFrame) -> int:
    """Return the number of pointer jumps per pass.

    With a broadcast join, extra jumps need no shuffle, so they are cheaper than another pass.
    """
    return 3 if can_broadcast(pointers_df) else 1


def _jump_pointers(paths_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    paths_df = paths_df.selectExpr("*", "IF(ending IS NULL, top, NULL) AS via")
    return lookup_join(paths_df, pointers_df, ["via"], "left").selectExpr(
        "node",
        "coalesce(ending, IF(next_top IS NULL, 'missing', next_ending)) AS ending",
        "coalesce(next_top, top) AS top",
        "depth + IF(ending IS NULL, coalesce(next_depth, -1), 0) AS depth",
    )
