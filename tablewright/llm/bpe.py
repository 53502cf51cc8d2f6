"""Byte-level byte-pair encoding (BPE) and decoding, implemented as DuckDB queries inside each Spark task.

Texts are pre-tokenized into words with a regex. Each task encodes a distinct word once: a recursive query over one
row per token merges the word's leftmost lowest-ranked pair until no merge applies. No shuffle is required.

A text's token IDs are packed into one binary value of little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map. Read it with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.llm.arrays import sizes_to_offsets, parent_indices, slice_by_weight
from tablewright.llm.batches import add_computed_columns
from tablewright.llm.words import get_text_buffers

# Matches contractions, then runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Each task clears its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 300_000
ROWS_PER_QUERY = 150_000

# The recursive query is quadratic in word length, so longer words are encoded in overlapping windows.
WINDOW_BYTES = 96

# Two tokens can merge if their concatenated bytes are in the vocabulary.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token::INTEGER AS token, tail.token::INTEGER AS next_token, whole.token::INTEGER AS rank
FROM (SELECT *, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.digits = whole.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = whole.digits[cut + 1:]
"""

# Each row holds a token, the position of its last byte, and the next token. Merging a pair drops the left row,
# writes the merged token to the right row, and links the preceding row to it. A token's ID is its rank.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, next_position, next_token, finished) AS (
    SELECT word, position, token, position + 1, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        tokens.word,
        tokens.position,
        IF(tokens.position = best.next_position, best.rank, token),
        IF(tokens.next_position = best.position, best.next_position, tokens.next_position),
        IF(tokens.next_position = best.position, best.rank, next_token),
        best.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min(rank) AS rank,
            min(rank::BIGINT << 32 | position) & 4294967295 AS position,
            min(rank::BIGINT << 32 | next_position) & 4294967295 AS next_position
        FROM tokens JOIN merges USING (token, next_token)
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT finished AND tokens.position IS DISTINCT FROM best.position
)
SELECT word, token FROM tokens WHERE finished ORDER BY position
"""

# DuckDB's string_agg only concatenates text, so token bytes are hex-encoded.
JOIN_TOKEN_BYTES_SQL = """
SELECT text_no, unhex(string_agg(digits, '' ORDER BY position)), count(*)
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text_no
"""


class BytePairTokenizer:
    """BPE tokenizer defined by a ranked vocabulary and a split pattern. Each task opens its own DuckDB database."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks, self.pattern = ranks, pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._encoded: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairTokenizer:
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. Executors don't need the file."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, entries)
            },
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        pre_tokenize = regex.compile(self.pattern).findall
        words_by_text = [pre_tokenize(text or "") for text in texts.to_pylist()]
        if len(self._encoded) > WORD_CACHE_SIZE:
            self._encoded.clear()
        uncached = list(
            set(chain.from_iterable(words_by_text)).difference(self._encoded)
        )
        self._encoded.update(
            zip(
                uncached,
                self._encode_words([word.encode() for word in uncached]),
                strict=True,
            )
        )
        return pa.array(
            [
                b"".join(map(self._encoded.__getitem__, words))
                for words in words_by_text
            ],
            pa.large_binary(),
        )

    def decode(self, packed_ids: pa.Array) -> list[bytes | None]:
        """Decode each sequence of token IDs to bytes, or to null if it contains an unknown or truncated ID."""
        token_counts, trailing_bytes = np.divmod(
            np.diff(get_text_buffers(packed_ids)[1]), ID_TYPE.itemsize
        )
        aligned = trailing_bytes == 0
        ids = get_text_buffers(packed_ids.filter(aligned))[0].view(ID_TYPE)
        text_indices = parent_indices(token_counts * aligned)
        token_table = pa.table(
            {"text_no": text_indices, "position": np.arange(len(ids)), "token": ids}
        )
        chunks_by_text = [[] for _ in token_counts]
        undecoded = token_counts + trailing_bytes
        for start in range(0, len(token_table), ROWS_PER_QUERY):
            self._database.register(
                "text_tokens", token_table.slice(start, ROWS_PER_QUERY)
            )
            for text_idx, decoded_bytes, decoded_count in self._database.execute(
                JOIN_TOKEN_BYTES_SQL
            ).fetchall():
                chunks_by_text[text_idx].append(decoded_bytes)
                undecoded[text_idx] -= decoded_count
        return [
            None if missing else b"".join(chunks)
            for chunks, missing in zip(chunks_by_text, undecoded, strict=True)
        ]

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        vocab_ids = {
            word: self.ranks[word].to_bytes(ID_TYPE.itemsize, "little")
            for word in words
            if word in self.ranks
        }
        oov_words = [word for word in words if word not in vocab_ids]
        windows = list(
            {
                word[start : start + WINDOW_BYTES]
                for word in oov_words
                for start in _window_starts(word)
            }
        )
        encoded_windows = dict(zip(windows, self._contract(windows), strict=True))
        return [
            vocab_ids.get(word)
            or encoded_windows.get(word)
            or self._splice(word, encoded_windows)
            for word in words
        ]

    def _contract(self, words: Sequence[bytes]) -> list[bytes]:
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        encoded = []
        for chunk in slice_by_weight(word_lengths, ROWS_PER_QUERY):
            lengths = word_lengths[chunk]
            tokens = self._byte_ids[np.frombuffer(b"".join(words[chunk]), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(lengths) - 1] = -1
            columns = [
                parent_indices(lengths),
                np.arange(len(tokens)),
                tokens,
                next_tokens,
            ]
            self._database.register(
                "word_bytes",
                pa.table(columns, ["word", "position", "token", "next_token"]),
            )
            merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
            packed_ids = merged["token"].astype(ID_TYPE).tobytes()
            offsets = sizes_to_offsets(np.bincount(merged["word"])) * ID_TYPE.itemsize
            encoded += [
                packed_ids[start:stop] for start, stop in pairwise(offsets.tolist())
            ]
        return encoded

    def _splice(self, word: bytes, encoded_windows: dict[bytes, bytes]) -> bytes:
        """Combine the encoded windows of a long word at tokens shared by adjacent windows.

        The result is exact: a token sequence is the encoding of its bytes if that holds for every adjacent
        pair, and here every such pair was adjacent in some window. A window that shares no token with the
        output so far is re-encoded from progressively earlier token boundaries.
        """
        reencode = cache(lambda window: self._contract([window])[0])
        output_tokens: list[tuple[int, int]] = []
        for start in _window_starts(word):
            stop, lookback = start + WINDOW_BYTES, 2
            window_tokens = self._place(encoded_windows[word[start:stop]], start)
            while start and not (
                overlap := set(window_tokens).intersection(
                    output_tokens[-WINDOW_BYTES - lookback :]
                )
            ):
                lookback *= 2
                start = output_tokens[max(len(output_tokens) - lookback, 0)][0]
                window_tokens = self._place(reencode(word[start:stop]), start)
            splice_offset = min(overlap)[0] if start else 0
            while output_tokens and output_tokens[-1][0] >= splice_offset:
                output_tokens.pop()
            output_tokens += [
                token for token in window_tokens if token[0] >= splice_offset
            ]
        return np.array([token for _, token in output_tokens], ID_TYPE).tobytes()

    def _place(self, packed_ids: bytes, start: int) -> list[tuple[int, int]]:
        """Return a ``(starting byte offset, token ID)`` pair for each token."""
        ids = np.frombuffer(packed_ids, ID_TYPE).tolist()
        offsets = (
            start + sizes_to_offsets([self._token_sizes[token] for token in ids])[:-1]
        )
        return list(zip(offsets.tolist(), ids, strict=True))

    @cached_property
    def _token_sizes(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self.ranks.items()}

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = pa.array(self.ranks.values(), pa.uint32())
        hex_tokens = [token.hex() for token in self.ranks]
        connection.from_arrow(pa.table({"token": ids, "digits": hex_tokens})).create(
            "vocabulary"
        )
        connection.execute(CREATE_MERGES_SQL)
        return connection


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each row's full ``text``, adding packed ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts produce no tokens, and special-token strings are treated as ordinary text. When pairs tie
    on rank, the leftmost merges first. Duplicate rows get the same IDs, and words of any length are encoded
    exactly. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    return _with_token_count(
        add_computed_columns(
            docs, ["text"], lambda texts: [tokenizer.encode(texts)], "token_ids binary"
        )
    )


def decode_tokens(rows: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is empty for null input and null for unknown IDs."""
    return add_computed_columns(
        rows, ["token_ids"], lambda ids: [tokenizer.decode(ids)], "decoded binary"
    )


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    return _with_token_count(
        add_computed_columns(
            docs, ["text"], round_trip, "token_ids binary, decoded binary"
        )
    )


def _with_token_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "n_tokens", expr(f"octet_length(token_ids) DIV {ID_TYPE.itemsize}")
    )


def _window_starts(word: bytes) -> range:
    stride = WINDOW_BYTES // 2
    return range(0, max(len(word) - stride, bool(word)), stride)
