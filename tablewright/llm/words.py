"""Tokenize Arrow string arrays into dictionary-encoded words without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import sizes_to_offsets, mix_hashes, parent_indices

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + bytes(len(_SEPARATORS)),
)

# Mask n selects the first n bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Small enough for the working arrays to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: bytes | np.ndarray, byte_offsets: np.ndarray, bounds: np.ndarray
    ) -> Words:
        """Split UTF-8 ``data`` at ``byte_offsets`` and dictionary-encode the resulting words."""
        words = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.sizes)


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    raw, offsets = _concat_texts(texts)
    boundaries = _find_word_boundaries(raw.translate(_NORMALIZATION_TABLE))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words.cut(
        raw.translate(_NORMALIZATION_TABLE, _SEPARATORS),
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


def split_unicode_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    return split_words(_normalize_unicode_text(texts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word in order and the word count per text, without building a vocabulary.

    The hashes match ``hash_texts`` applied to the words from ``split_unicode_words``.
    """
    raw, offsets = _concat_texts(_normalize_unicode_text(texts))
    normalized = raw.translate(_NORMALIZATION_TABLE)
    boundaries = _find_word_boundaries(normalized)
    starts, ends = boundaries[0::2], boundaries[1::2]
    sizes = ends - starts
    hashes = _hash_span_prefixes(np.frombuffer(normalized, np.uint8), starts, sizes)
    long_idx = np.flatnonzero(sizes > 16)
    long_words = map(
        normalized.__getitem__,
        map(slice, starts[long_idx].tolist(), ends[long_idx].tolist()),
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_idx)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word in ``text``, as tokenized by ``split_words``."""
    return _find_word_boundaries((text + b" ").translate(_NORMALIZATION_TABLE)).reshape(
        -1, 2
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per text, stable across processes. Texts of up to 16 bytes are hashed as two integers."""
    data, offsets = get_text_buffers(texts)
    sizes = np.diff(offsets)
    hashes = _hash_span_prefixes(data, offsets[:-1], sizes)
    is_long = sizes > 16
    long_texts = (
        texts.filter(is_long).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes[is_long] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_texts), np.uint64, len(long_texts)
    )
    return hashes


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _normalize_unicode_text(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return data.tobytes(), offsets


def _hash_span_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash the size and the first 16 bytes of each span of ``data``."""
    uint64_view = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=(1,)
    )
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        offsets, lengths = starts[batch], sizes[batch]
        state = mix_hashes(
            uint64_view[offsets] & _BYTE_MASKS.take(lengths, mode="clip"), lengths
        )
        long_idx = np.flatnonzero(lengths > 8)
        state[long_idx] ^= uint64_view[offsets[long_idx] + 8] & _BYTE_MASKS.take(
            lengths[long_idx] - 8, mode="clip"
        )
        hashes[batch] = mix_hashes(state)
    return hashes


def _find_word_boundaries(normalized: bytes) -> np.ndarray:
    is_word_byte = np.frombuffer(normalized, np.uint8) != 0
    return np.flatnonzero(np.diff(is_word_byte, prepend=False))
