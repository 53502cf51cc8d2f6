"""Exact near-duplicate detection for embeddings, using tiled comparison in principal component order.

Unit vectors are rotated so that the highest-energy dimensions come first. A pair's cosine similarity is at most
its dot product over the leading dimensions plus the product of the residual norms, so most pairs are pruned early.
Vectors are partitioned into tiles along the first component, and tiles too far apart on it are never compared.
Each task compares two tiles and emits link counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
)

from tablewright.llm.arrays import unpack_lists
from tablewright.llm.batches import add_computed_columns, store
from tablewright.llm.graphs import find_connected_components, union_edges
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import add_row_numbers

# Each task holds two tiles and compares them in blocks that fit in the CPU cache.
TILE_ROWS = 4096
TILE_VALUES = 1 << 21
BLOCK_ROWS = 256

# Vectors with more dimensions are not rotated, which bounds the size of the basis sent to tasks.
MAX_ROTATED_DIMENSIONS = 2048

# Fractions of the dimensions after which the similarity upper bound is checked.
PRUNING_FRACTIONS = (0.25, 0.5, 0.75)

# The bounds are computed in single precision, so pairs this close to the threshold are never pruned.
_PRUNING_TOLERANCE = 1e-3

_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def cluster_embeddings(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Cluster embeddings of equal ``label`` and dimension whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows linked to it; ``component_id``,
    the smallest id in its connected component; and ``kept``, whether that id is its own. Other columns are ignored.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite element. Duplicate rows link to each other, and rows with the same id belong to the same component.
    Similarity is computed in double precision, vectors may have any dimension, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    flagged = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        expr(f"({_IS_VALID_EMBEDDING}) IS TRUE").alias("usable"),
    )
    valid = flagged.filter("usable").drop("usable")
    copy_counts = valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_vectors = store(copy_counts.withColumn("size", array_size("embedding")))
    basis = _compute_principal_basis(distinct_vectors)
    tiled = _assign_tiles(distinct_vectors, basis)
    tile_matches = store(_compare_tiles(tiled, basis, threshold))

    degrees = tile_matches.groupBy("row_no").agg(F.sum("links").alias("links"))
    link_counts = tiled.join(degrees, "row_no", "left").selectExpr(
        "label", "embedding", "node", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    linked = lookup_join(valid, store(link_counts), ["label", "embedding"]).select(
        "vec_id", "node", "n_links"
    )
    linked = store(
        linked.union(flagged.filter("NOT usable").select("vec_id", "vec_id", lit(0)))
    )
    components = find_connected_components(
        tile_matches.select("node", "root").union(linked.select("vec_id", "node"))
    )
    clustered = lookup_join(
        linked, components.toDF("vec_id", "component"), ["vec_id"], "left"
    )
    return clustered.selectExpr(
        "vec_id",
        "n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray | None, basis: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the indices of pairs that meet the threshold. Self-join ``left`` if ``right`` is None."""
    left_tile = _Tile(left, basis)
    right_tile = left_tile if right is None else _Tile(right, basis)
    for row_start, col_start in product(
        range(0, len(left), BLOCK_ROWS), range(0, len(right_tile.vectors), BLOCK_ROWS)
    ):
        if right is None and col_start < row_start:
            continue
        rows = np.arange(row_start, min(row_start + BLOCK_ROWS, len(left)))
        cols = np.arange(
            col_start, min(col_start + BLOCK_ROWS, len(right_tile.vectors))
        )
        dot_products = np.zeros((len(rows), len(cols)), np.float32)
        if right is None and col_start == row_start:
            dot_products[np.tril_indices(len(rows))] = -np.inf
        for (left_slice, left_residual), (right_slice, right_residual) in zip(
            left_tile.steps, right_tile.steps, strict=True
        ):
            dot_products += left_slice[rows] @ right_slice[cols].T
            is_candidate = (
                dot_products + np.outer(left_residual[rows], right_residual[cols])
                >= threshold - _PRUNING_TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            cols = cols[col_mask]
            dot_products = dot_products[row_mask][:, col_mask]
            if not len(rows):
                break
        else:
            cosines = (
                left_tile.vectors[rows]
                @ right_tile.vectors[cols].T
                / np.outer(left_tile.norms[rows], right_tile.norms[cols])
            )
            match_rows, match_cols = np.nonzero(
                (cosines >= threshold) & np.isfinite(dot_products)
            )
            yield rows[match_rows], cols[match_cols]


class _Tile:
    """Vectors plus, for each pruning step, the next slice of the rotated unit vectors and the residual norms."""

    def __init__(self, vectors: np.ndarray, basis: np.ndarray) -> None:
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        rotated = _rotate_vectors(vectors, basis).astype(np.float32)
        offsets = [
            0,
            *(math.ceil(fraction * vectors.shape[1]) for fraction in PRUNING_FRACTIONS),
        ]
        self.steps = [
            (
                np.ascontiguousarray(rotated[:, start:stop]),
                np.linalg.norm(rotated[:, stop:], axis=1),
            )
            for start, stop in pairwise(offsets)
        ]


def _compute_principal_basis(distinct_vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors of the most common dimension, as columns by descending energy."""
    size_counts = (
        distinct_vectors.filter(col("size") <= MAX_ROTATED_DIMENSIONS)
        .groupBy("size")
        .count()
    )
    most_common = size_counts.orderBy(desc("count"), "size").first()
    dim = most_common.size if most_common else 0

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    vectors = distinct_vectors.filter(col("size") == dim).select("embedding")
    totals = (
        vectors.mapInArrow(compute_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((dim, dim))
    moments.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _assign_tiles(distinct_vectors: DataFrame, basis: np.ndarray) -> DataFrame:
    """Sort each label's vectors by their first component and partition them into tiles of bounded size."""

    def project_first_component(
        embeddings: pa.Array, sizes: pa.Array
    ) -> list[np.ndarray]:
        projections = np.zeros(len(sizes))
        sizes = sizes.to_numpy()
        for size in np.unique(sizes):
            projections[sizes == size] = _rotate_vectors(
                _to_scaled_matrix(embeddings.filter(sizes == size)), basis
            )[:, 0]
        return [projections]

    projected = add_computed_columns(
        distinct_vectors, ["embedding", "size"], project_first_component, "lead double"
    )
    numbered = add_row_numbers(projected, ["label", "size", "lead", "node"])
    tile = expr(f"row_no DIV greatest(least({TILE_ROWS}, {TILE_VALUES} DIV size), 1)")
    return store(numbered.withColumn("tile", tile))


def _compare_tiles(tiled: DataFrame, basis: np.ndarray, threshold: float) -> DataFrame:
    """For each tile pair, return every linked vector's number of ``links`` and the ``root`` of its local component."""
    # Linked unit vectors are at most this far apart, both overall and along any single component.
    max_distance = math.sqrt(2 - 2 * threshold) + _PRUNING_TOLERANCE
    tiles = tiled.groupBy("label", "size", "tile").agg(
        (F.min("lead") / max_distance).alias("start")
    )
    window = Window.partitionBy("label", "size").orderBy("start")
    # Include the tile before the first one that starts in range, since it may still end in range.
    min_tile = greatest(
        F.min("tile").over(window.rangeBetween(-1, 0)) - 1, F.min("tile").over(window)
    )
    tile_ranges = tiles.select(
        "label", "size", min_tile.alias("lowest"), col("tile").alias("upper")
    )
    tile_pairs = tile_ranges.withColumn(
        "lower", explode(sequence("lowest", "upper"))
    ).drop("lowest")
    pair_members = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("lower", "upper")))
    )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_no")
        vectors = _to_scaled_matrix(table["embedding"].combine_chunks())
        nodes = table["node"].to_numpy()
        copy_counts = table["copies"].to_numpy()
        offset = int(
            np.count_nonzero(table["tile"].to_numpy() < table["upper"][0].as_py())
        )
        tile_vectors = (
            (vectors, None)
            if table["lower"][0] == table["upper"][0]
            else (vectors[:offset], vectors[offset:])
        )
        link_counts = np.zeros(len(table), np.int64)
        parents = np.arange(len(table))
        for left, right in find_similar_pairs(*tile_vectors, basis, threshold):
            np.add.at(link_counts, left, copy_counts[right + offset])
            np.add.at(link_counts, right + offset, copy_counts[left])
            union_edges(parents, left, right + offset)
        roots = nodes.copy()
        np.minimum.at(roots, parents, nodes)
        result = pa.table(
            {
                "row_no": table["row_no"],
                "node": nodes,
                "links": link_counts,
                "root": roots[parents],
            }
        )
        return result.filter(link_counts > 0)

    replicated = (
        tiled.withColumn("node", col("node").cast("bigint"))
        .drop("lead")
        .join(pair_members, ["label", "size", "tile"])
    )
    grouped = replicated.groupBy("label", "size", "lower", "upper")
    return grouped.applyInArrow(
        compare_tile_pair, "row_no bigint, node bigint, links bigint, root bigint"
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled exactly by a power of two to avoid overflow when squared."""
    vectors = (
        unpack_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_vectors(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Normalize the vectors and rotate them if their dimension matches ``basis``. The bounds hold either way."""
    return (
        _l2_normalize(vectors) @ basis
        if vectors.shape[1] == len(basis)
        else _l2_normalize(vectors)
    )
