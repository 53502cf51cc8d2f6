"""Count SentencePiece tokens per document without encoding each document.

In a typical model, tokens never cross word boundaries, so a text's token count is the sum over its pre-tokens
(words with their leading spaces). Each distinct pre-token in the corpus is encoded once, and its token count
is joined to the per-document pre-token frequencies.
"""

from __future__ import annotations

from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    log,
    octet_length,
    xxhash64,
)

from tablewright.llm.batches import add_computed_columns, map_slices, store
from tablewright.llm.documents import KEY_TYPE, Corpus
from tablewright.llm.words import Words, get_text_buffers

# SentencePiece encodes spaces as this symbol and treats it as a space in the input.
SPACE_MARK = "▁"

# The most frequent short pre-tokens are sent to every task (a few megabytes at most). This keeps all hot keys and
# most rows out of the shuffle: any other short pre-token accounts for under 1 / FREQUENT_PRETOKENS of occurrences.
FREQUENT_PRETOKENS = 100_000
FREQUENT_PRETOKEN_BYTES = 64


class PieceCounter:
    """Token counter for a SentencePiece BPE model that uses identity normalization and splits at word boundaries."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return type(self), (self.model,)

    @classmethod
    def load(cls, path: str | Path) -> PieceCounter:
        """Load a ``.model`` file and validate that its token counts are additive. Executors don't need the file."""
        model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if SPACE_MARK not in pieces or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                f"{path} must have a piece for a space, and none that spans words"
            )
        probe = "A  ﬁ\t é "
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{path} must put a space before a text and otherwise leave it unchanged"
            )
        return cls(model)

    def count(self, pretokens: pa.Array) -> list[int]:
        """Count tokens per pre-token, stripping the first space since the model re-adds it. A lone space is one token."""
        stripped = (
            pc.utf8_slice_codeunits(pretokens, 1)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return [
            max(len(ids), 1) for ids in self._processor.encode(stripped, num_threads=1)
        ]

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def split_pretokens(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split before every run of spaces."""
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = get_text_buffers(
        pc.if_else(
            pc.equal(normalized, ""),
            "",
            pc.binary_join_element_wise("", normalized, " "),
        )
    )
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.cut(data, boundaries, np.searchsorted(boundaries, offsets))


def build_pretoken_vocabulary(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus frequency (``uses``) and token count (``pieces``)."""
    partial_counts = map_slices(
        docs.select("text"), _count_pretokens, "pretoken string, uses bigint"
    )
    frequencies = partial_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return add_computed_columns(
        frequencies,
        ["pretoken"],
        lambda pretokens: [counter.count(pretokens)],
        "pieces int",
    )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, excluding BOS and EOS tokens.

    Null and empty texts count as 0. Rows with the same id and text count as one document; other rows with a
    duplicate or null id are counted separately. Extra columns are ignored, and empty input returns no rows.
    """
    vocabulary = store(build_pretoken_vocabulary(docs, counter))
    short_pretokens = vocabulary.filter(
        octet_length("pretoken") <= FREQUENT_PRETOKEN_BYTES
    )
    frequent = short_pretokens.filter(
        col("uses") > _frequency_at_rank(short_pretokens, FREQUENT_PRETOKENS)
    ).toArrow()
    token_counts = dict(
        zip(
            frequent["pretoken"].to_pylist(),
            frequent["pieces"].to_pylist(),
            strict=True,
        )
    )
    schema = f"doc {KEY_TYPE}, pretoken string, uses bigint, n_bytes bigint"
    frequencies = map_slices(
        Corpus.of(docs).texts,
        partial(_count_document_pretokens, frequent=token_counts),
        schema,
    )
    # Subtotal rows have a null pre-token. Use the document hash as their join key to avoid skew.
    salted = frequencies.withColumn(
        "pretoken", coalesce("pretoken", xxhash64("doc").cast("string"))
    )
    joined = salted.join(vocabulary.select("pretoken", "pieces"), "pretoken", "left")
    totals = joined.groupBy("doc.doc_id", "doc.variant").agg(
        F.max("n_bytes").alias("n_bytes"),
        expr("sum(uses * IF(n_bytes IS NULL, pieces, 1)) DIV count(n_bytes)").alias(
            "n_tokens"
        ),
    )
    return totals.drop("variant")


def _frequency_at_rank(vocabulary: DataFrame, rank: int) -> int:
    """Return a frequency cutoff exceeded by at most ``rank`` pre-tokens, using a fine-grained log histogram."""
    histogram = vocabulary.groupBy(floor(log(1.1, "uses"))).agg(
        F.max("uses").alias("uses"), F.count("*").alias("size")
    )
    for bucket in sorted(histogram.collect(), reverse=True):
        rank -= bucket.size
        if rank < 0:
            return bucket.uses
    return 0


def _count_pretokens(texts: pa.Array) -> tuple:
    pretokens = split_pretokens(texts)
    return pretokens.vocabulary, np.bincount(pretokens.codes)


def _count_document_pretokens(
    docs: pa.Array, texts: pa.Array, frequent: dict[str, int]
) -> tuple:
    """For each document, return a token subtotal row for frequent pre-tokens and a count row per other pre-token."""
    pretokens = split_pretokens(texts)
    vocab_token_counts = np.array(
        [
            frequent.get(text, -1)
            for text in pretokens.vocabulary.to_numpy(zero_copy_only=False)
        ],
        np.int64,
    )
    token_counts = vocab_token_counts[pretokens.codes]
    text_indices = pretokens.owners
    subtotals = np.bincount(
        text_indices, np.maximum(token_counts, 0), len(texts)
    ).astype(np.int64)
    rare_keys, frequencies = np.unique(
        (text_indices << 32 | pretokens.codes)[token_counts < 0], return_counts=True
    )
    byte_lengths = pc.binary_length(texts).fill_null(0)
    return (
        pa.concat_arrays([docs, docs.take(rare_keys >> 32)]),
        pa.concat_arrays(
            [
                pa.nulls(len(docs), pa.large_string()),
                pretokens.vocabulary.take(rare_keys & 0xFFFFFFFF),
            ]
        ),
        np.concatenate([subtotals, frequencies]),
        pa.concat_arrays([byte_lengths, pa.nulls(len(rare_keys), byte_lengths.type)]),
    )
