"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) over DartMinHash signatures.

Each text is represented as a multiset of shingles (lowercased word n-grams). Two texts match if their weighted
Jaccard similarity meets a threshold. LSH banding generates candidate pairs, and each match is verified against
the full texts, so there are no false positives. Clusters are the connected components of the match graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
)

from tablewright.llm.arrays import (
    mix_hashes,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tablewright.llm.batches import (
    add_computed_columns,
    store,
    materialize_with_cleanup,
)
from tablewright.llm.bitmaps import Bitmaps, max_symmetric_difference
from tablewright.llm.candidates import (
    iter_pair_batches,
    assign_item_ids,
    generate_candidates,
    find_remaining_pairs,
    verify_pairs,
)
from tablewright.llm.dart_minhash import WeightedSets, compute_dart_signatures
from tablewright.llm.documents import Corpus
from tablewright.llm.graphs import find_connected_components
from tablewright.llm.words import hash_texts, get_text_buffers, split_unicode_words
from tablewright.operators.joins import lookup_join
from tablewright.storage import unique_name

TILE_ROWS = 512
PAIRS_PER_BATCH = 1 << 12

# Truncate each signature coordinate to 16 bits; accidental collisions are negligible.
COORDINATE_TYPE = np.dtype("<u2")

# Still verify pairs whose signature agreement is up to this many standard deviations below the threshold.
AGREEMENT_DEVIATIONS = 4.5

# Bitmap bits per shingle by which a matching pair may differ. Keeps the bitmap error within a few percent.
BITS_PER_DIFFERENCE = 20
MAX_BITMAP_PARTS = 1 << 12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH banding parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_width

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return each text's shingle multiset. A text with 1 to ``shingle_words`` words yields a single shingle."""
        words = split_unicode_words(texts)
        hashes = hash_texts(words.vocabulary)[words.codes]
        counts = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        text_indices = parent_indices(counts)
        starts = concat_ranges(counts, words.bounds[:-1])
        lengths = np.minimum(words.sizes, self.shingle_words)[text_indices]
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix_hashes(
                shingles
                ^ hashes.take(starts + offset, mode="clip") * (offset < lengths)
            )
        return _build_weighted_sets(len(texts), text_indices, shingles)

    def signatures(self, texts: pa.Array) -> list[bytes | None]:
        shingles = self.shingles(texts)
        signatures = compute_dart_signatures(shingles, self.coordinates).astype(
            COORDINATE_TYPE
        )
        return [
            row.tobytes() if total else None
            for row, total in zip(signatures, shingles.totals, strict=True)
        ]

    def bitmaps(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the shingle count and shingle bitmap of each text."""
        shingles = self.shingles(texts)
        bits = BITS_PER_DIFFERENCE * max_symmetric_difference(
            2 * shingles.totals, self.threshold
        )
        return (
            shingles.totals.astype(np.int64),
            Bitmaps.of_sets(*shingles.strips()[:2], bits, MAX_BITMAP_PARTS).to_arrow(),
        )

    def similarity(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the weighted Jaccard similarity of each pair of texts, or 0 if neither contains a word."""
        left_sets = self.shingles(left)
        right_sets = self.shingles(right)
        keys = mix_hashes(left_sets.elements, left_sets.owners), mix_hashes(
            right_sets.elements, right_sets.owners
        )
        _, left_idx, right_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        overlap = np.bincount(
            left_sets.owners[left_idx],
            np.minimum(left_sets.weights[left_idx], right_sets.weights[right_idx]),
            len(left),
        )
        return overlap / np.maximum(left_sets.totals + right_sets.totals - overlap, 1)

    def band_keys(self) -> Column:
        """Hash each band of ``signature`` to a bucket key. ``key % bands`` gives the band index."""
        band_bytes = self.band_width * COORDINATE_TYPE.itemsize
        hash_exprs = (
            f"(xxhash64(substring(signature, {band * band_bytes + 1}, {band_bytes})) >>> 2)"
            for band in range(self.bands)
        )
        return array(
            *(
                F.expr(f"{expr} DIV {self.bands} * {self.bands} + {band}")
                for band, expr in enumerate(hash_exprs)
            )
        )

    def plausible_pairs(
        self, entries: pa.RecordBatch, blocks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate pairs that pass the full-signature filter, with their estimated similarity."""
        for left, right, matches in self._agreeing_pairs(entries, blocks):
            yield left, right, matches.mean(axis=1)

    def possible_pairs(
        self, entries: pa.RecordBatch, blocks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield pairs that pass the signature and bitmap filters, each only in its first matching band."""
        bitmaps = Bitmaps.from_arrow(entries["bitmap"])
        sizes = entries["size"].to_numpy()
        bands = entries["band"].to_numpy()
        for left, right, matches in self._agreeing_pairs(entries, blocks):
            is_first_band = (
                matches.reshape(-1, self.bands, self.band_width)
                .all(axis=2)
                .argmax(axis=1)
                == bands[left]
            )
            left = left[is_first_band]
            right = right[is_first_band]
            passed = bitmaps.differences(left, right) <= max_symmetric_difference(
                sizes[left] + sizes[right], self.threshold
            )
            yield left[passed], right[passed], np.ones(passed.sum())

    def _agreeing_pairs(
        self, entries: pa.RecordBatch, blocks: np.ndarray
    ) -> Iterator[tuple]:
        signatures = (
            get_text_buffers(entries["signature"])[0]
            .view(COORDINATE_TYPE)
            .reshape(-1, self.coordinates)
        )
        stddev = math.sqrt(self.threshold * (1 - self.threshold) * self.coordinates)
        min_matches = self.threshold * self.coordinates - AGREEMENT_DEVIATIONS * stddev
        pair_counts = run_offsets(blocks)[blocks + 1] - np.arange(len(blocks)) - 1
        for left, right in iter_pair_batches(pair_counts, PAIRS_PER_BATCH):
            matches = signatures[left] == signatures[right]
            passed = matches.sum(axis=1, dtype=np.uint16) >= min_matches
            yield left[passed], right[passed], matches[passed]


DEFAULT_CONFIG = NearDuplicateConfig()


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each document's ``doc_id``, its cluster (``class_id``) and whether it is the representative (``kept``).

    ``class_id`` is the representative's id: the smallest in the cluster, nulls last. Identical texts always share
    a cluster. Texts without words match only exact duplicates, and null texts never match. Rows with the same id
    and text count as one document; ``Corpus`` breaks other ties on id. Extra columns are ignored.
    The threshold is inclusive, texts are never truncated, and empty input returns no rows.
    """
    clusters = materialize_with_cleanup(lambda: _assign_clusters(Corpus.of(docs), rule))
    return clusters.selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "doc = first AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, preserving the input columns."""
    corpus = Corpus.of(docs)
    marker_col = unique_name("kept")
    representatives = materialize_with_cleanup(
        lambda: _assign_clusters(corpus, rule)
        .filter("doc = first")
        .select("doc", lit(True).alias(marker_col))
    )
    deduplicated = corpus.attach(representatives, "inner").drop(marker_col)
    return (
        deduplicated
        if corpus.ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _assign_clusters(corpus: Corpus, rule: NearDuplicateConfig) -> DataFrame:
    """Map each ``doc`` to its cluster representative, ``first``. Exact duplicates are compared only once."""
    digest = unhex(sha2("text", 256)).alias("digest")
    signatures = add_computed_columns(
        corpus.texts,
        ["text"],
        lambda texts: [rule.signatures(texts)],
        "signature binary",
    )
    signatures = store(signatures.select("doc", digest, "signature"))
    non_null_docs = signatures.filter("digest IS NOT NULL")
    first_doc = F.min(struct("doc", "signature")).alias("first")
    unique_docs = assign_item_ids(
        non_null_docs.groupBy("digest").agg(first_doc).select("digest", "first.*"),
        ["doc"],
    )

    representatives = unique_docs.selectExpr("item AS cluster", "doc AS leader")
    components = store(
        lookup_join(
            _find_components(corpus, unique_docs, rule), representatives, ["cluster"]
        )
    )
    digest_mapping = store(
        unique_docs.join(components, "item", "left").selectExpr(
            "digest", "coalesce(leader, doc) AS first"
        )
    )
    clusters = lookup_join(
        non_null_docs.select("doc", "digest"), digest_mapping, ["digest"]
    ).select("doc", "first")
    clusters = clusters.union(signatures.filter("digest IS NULL").select("doc", "doc"))
    return clusters if corpus.ids_are_unique else clusters.distinct()


def _find_components(
    corpus: Corpus, unique_docs: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Map each matched ``item`` to its component's smallest item, ``cluster``, omitting self-mappings."""
    colliding_docs = _filter_by_shared_bands(unique_docs, rule)
    entries = colliding_docs.select("item", "signature", explode("keys").alias("key"))
    candidates = generate_candidates(entries, rule.plausible_pairs, TILE_ROWS)
    candidate_docs = store(colliding_docs.join(candidates, "item", "left_semi"))
    texts = store(corpus.with_texts(candidate_docs.select("doc", "item")).drop("doc"))
    candidate_pairs = candidates.select("item", explode("partners").alias("partner"))
    clusters = find_connected_components(
        verify_pairs(candidate_pairs, texts, rule.similarity, rule.threshold)
    )

    bitmaps = add_computed_columns(
        texts, ["text"], rule.bitmaps, "size bigint, bitmap binary"
    ).drop("text")
    multi_cluster_entries = _find_multi_cluster_buckets(
        candidate_docs.join(bitmaps, "item"), clusters
    ).withColumn("band", col("key") % rule.bands)
    remaining_pairs = find_remaining_pairs(
        multi_cluster_entries, rule.possible_pairs, TILE_ROWS, later_partners=True
    )
    new_edges = store(
        verify_pairs(remaining_pairs, texts, rule.similarity, rule.threshold)
    )
    return (
        find_connected_components(clusters.union(new_edges))
        if new_edges.count()
        else clusters
    )


def _filter_by_shared_bands(
    unique_docs: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Keep documents that share an LSH bucket and add the shared ``keys``. Bucketing shuffles only the keys."""
    bands = unique_docs.filter("signature IS NOT NULL").select(
        "item", explode(rule.band_keys()).alias("key")
    )
    shared_keys = store(bands.groupBy("key").count().filter("count > 1").select("key"))
    # Spark can split skewed partitions in this join because nothing downstream requires partitioning by key.
    collisions = bands.join(shared_keys.hint("merge"), "key", "left_semi")
    keys = collisions.groupBy("item").agg(collect_list("key").alias("keys"))
    return store(unique_docs.select("item", "doc", "signature").join(keys, "item"))


def _find_multi_cluster_buckets(
    candidate_docs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return entries of buckets that span multiple clusters, marking those outside the largest one as ``open``."""
    labelled = candidate_docs.join(clusters, "item", "left").withColumn(
        "cluster", coalesce("cluster", "item")
    )
    entries = store(labelled).select(
        "item", "cluster", "signature", "size", "bitmap", explode("keys").alias("key")
    )
    sizes = entries.groupBy("key", "cluster").count()
    buckets = sizes.groupBy("key").agg(
        max_by("cluster", "count").alias("largest"), F.count("*").alias("clusters")
    )
    multi_cluster_entries = lookup_join(
        entries, store(buckets.filter("clusters > 1").drop("clusters")), ["key"]
    )
    return multi_cluster_entries.withColumn("open", F.expr("cluster != largest")).drop(
        "largest"
    )


def _build_weighted_sets(
    count: int, set_indices: np.ndarray, elements: np.ndarray
) -> WeightedSets:
    keys = mix_hashes(elements, set_indices)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    weights = np.zeros(len(keys))
    weights[order[offsets[:-1]]] = np.diff(offsets)
    return WeightedSets(
        count, set_indices[weights > 0], elements[weights > 0], weights[weights > 0]
    )
