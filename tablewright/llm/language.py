"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by
the mean log frequency of its known character n-grams, using the longest n-gram length that has a match.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tablewright.llm.arrays import (
    mix_hashes,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tablewright.llm.batches import add_computed_columns, map_slices, store
from tablewright.llm.documents import unpack_rows, pack_rows
from tablewright.llm.words import Words, hash_texts, split_unicode_words
from tablewright.plans.lineage import intermediate_results

UNDETERMINED = "und"

# Together with the minimum feature frequency, this bounds the model size.
MAX_LANGUAGES = 500

# Features are indexed by level: 0 for whole words, otherwise the n-gram length.
WORD_LEVEL = 0

# Smoothing: a feature unseen in a language is assigned the minimum frequency divided by this factor.
UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class FrequencyTable:
    """Sorted feature hashes, each with the languages it occurs in and its log-frequency gain in each."""

    keys: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> FrequencyTable:
        order = np.lexsort((languages, keys))
        offsets = run_offsets(keys[order])
        return cls(keys[order][offsets[:-1]], offsets, languages[order], gains[order])

    def score(
        self, words: np.ndarray, features: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to ``scores[language, word]``; return a scored-word mask."""
        key_indices = np.searchsorted(self.keys, features)
        is_known = key_indices < len(self.keys)
        is_known[is_known] = self.keys[key_indices[is_known]] == features[is_known]
        words = words[is_known]
        key_indices = key_indices[is_known]
        match_counts = np.bincount(words, minlength=scores.shape[1])
        lang_counts = self.bounds[key_indices + 1] - self.bounds[key_indices]
        entries = concat_ranges(lang_counts, self.bounds[key_indices])
        words = np.repeat(words, lang_counts)
        np.add.at(
            scores.ravel(),
            self.languages[entries] * scores.shape[1] + words,
            self.gains[entries] / match_counts[words],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, with one frequency table per level."""

    languages: list[str]
    tables: list[FrequencyTable]

    def predict(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        text_indices = words.owners
        n_texts = len(words.sizes)
        if not self.languages:
            return labels.repeat(n_texts), np.zeros(n_texts)
        has_letter = _has_letter(words.vocabulary)
        word_counts = np.bincount(text_indices, has_letter[words.codes], n_texts)
        word_scores = self._word_scores(words.vocabulary, has_letter)
        totals = np.stack(
            [
                np.bincount(text_indices, scores[words.codes], n_texts)
                for scores in word_scores
            ],
            axis=1,
        )
        # Words in a text are highly correlated, so confidence scales only with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(word_counts, 1))[:, None]
        )
        return labels[np.where(word_counts, totals.argmax(axis=1), -1)], np.where(
            word_counts, 1 / odds.sum(axis=1), 0
        )

    def _word_scores(self, vocabulary: pa.Array, has_letter: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.flatnonzero(has_letter)
        for level in (WORD_LEVEL, *range(len(self.tables) - 1, WORD_LEVEL, -1)):
            word_indices, features = _extract_features(vocabulary.take(unscored), level)
            is_scored = self.tables[level].score(
                unscored[word_indices], features, scores
            )
            unscored = unscored[~is_scored[unscored]]
        return scores


def fit_language_model(
    docs: DataFrame, longest_gram: int = 4, min_frequency: float = 1e-5
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of ``text`` per ``lang``, ignoring rows where either is null.

    Each language keeps the features whose relative frequency within their level is at least ``min_frequency``,
    so at most ``1 / min_frequency`` per level regardless of corpus size. Duplicate rows are each counted.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    total_count = F.sum("uses").alias("uses")
    with intermediate_results():
        words = map_slices(
            labelled, _count_words, "lang string, word string, uses bigint"
        )
        features = map_slices(
            words.groupBy("lang", "word").agg(total_count),
            partial(_count_features, longest_gram=longest_gram),
            "lang string, level int, feature bigint, uses bigint",
        )
        counts = store(features.groupBy("lang", "level", "feature").agg(total_count))
        totals = store(
            counts.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
        )
        languages = sorted(
            row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        frequencies = counts.join(broadcast(totals), ["lang", "level"]).withColumn(
            "share", expr("uses / total")
        )
        frequent_features = (
            frequencies.filter(col("share") >= min_frequency)
            .select("lang", "level", "feature", "share")
            .toArrow()
        )

    levels = frequent_features["level"].to_numpy()
    keys = frequent_features["feature"].to_numpy()
    lang_ids = (
        pc.index_in(frequent_features["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int64)
    )
    gains = np.log(
        frequent_features["share"].to_numpy() * UNSEEN_PENALTY / min_frequency
    )
    level_masks = (levels == level for level in range(longest_gram + 1))
    return LanguageModel(
        languages,
        [
            FrequencyTable.of(keys[mask], lang_ids[mask], gains[mask])
            for mask in level_masks
        ],
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed only from each row's full ``text``, with no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the alphabetically first language. Duplicate rows get the same prediction. Existing
    columns with the output names are overwritten, and empty input returns no rows.
    """
    return add_computed_columns(
        docs,
        ["text"],
        lambda texts: model.predict(split_unicode_words(texts)),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``. Adds no columns."""
    allowed_languages = list(model.languages if wanted is None else wanted)
    predictions = identify_language(pack_rows(docs), model)
    return unpack_rows(
        predictions.filter(
            col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
        )
    )


def _count_words(languages: pa.Array, texts: pa.Array) -> tuple:
    words = split_unicode_words(texts)
    encoded_langs = languages.dictionary_encode()
    pairs = (
        np.repeat(encoded_langs.indices.to_numpy().astype(np.int64) << 32, words.sizes)
        | words.codes
    )
    pairs, counts = np.unique(
        pairs[_has_letter(words.vocabulary)[words.codes]], return_counts=True
    )
    return (
        encoded_langs.dictionary.take(pairs >> 32),
        words.vocabulary.take(pairs & 0xFFFFFFFF),
        counts,
    )


def _count_features(
    languages: pa.Array, words: pa.Array, uses: pa.Array, longest_gram: int
) -> tuple:
    encoded_langs = languages.dictionary_encode()
    level_tables = []
    for level in range(longest_gram + 1):
        word_indices, features = _extract_features(words, level)
        occurrences = pa.table(
            {
                "lang": encoded_langs.indices.take(word_indices),
                "feature": features,
                "uses": uses.take(word_indices),
            }
        )
        level_counts = occurrences.group_by(
            ["lang", "feature"], use_threads=False
        ).aggregate([("uses", "sum")])
        level_tables.append(
            level_counts.append_column("level", pa.repeat(level, len(level_counts)))
        )
    counts = pa.concat_tables(level_tables)
    lang_ids, *other_cols = (
        counts[name].combine_chunks()
        for name in ("lang", "level", "feature", "uses_sum")
    )
    return encoded_langs.dictionary.take(lang_ids), *other_cols


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every feature. Words are space-padded for n-grams of length 2 or more."""
    if level == WORD_LEVEL:
        return np.arange(len(words)), hash_texts(words).view(np.int64)
    padding = " " if level > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2 * len(padding)
    ngram_counts = np.maximum(lengths - level + 1, 0)
    starts = concat_ranges(ngram_counts, np.cumsum(lengths) - lengths)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(level):
        hashes = mix_hashes(hashes, code_points[starts + offset])
    return parent_indices(ngram_counts), hashes.view(np.int64)


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
