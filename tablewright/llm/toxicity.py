"""Score texts for toxicity using a convolutional network with per-language calibrated thresholds.

The network is trained on a bounded sample, then scores all documents in one pass without a shuffle. Thresholds
are calibrated on all labelled documents held out from training. The language is detected from the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    exp,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    try_element_at,
    xxhash64,
)

from tablewright.llm.arrays import pack_lists, unpack_lists
from tablewright.llm.batches import add_computed_columns, store
from tablewright.llm.language import LanguageModel, fit_language_model
from tablewright.llm.text_cnn import BATCH_SIZE, TextCnn, train_cnn
from tablewright.llm.words import hash_texts, split_unicode_words
from tablewright.operators.joins import lookup_join

# Maximum size of the training sample, in documents and bytes of text.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 << 20

EPOCHS = 4
MIN_STEPS = 100

# Hold out one in this many labelled documents for calibration, even if the training sample has room.
CALIBRATION_ONE_IN = 5

# Bin width and range of the log odds histogram used to fit thresholds.
HISTOGRAM_BIN_WIDTH = 0.05
MAX_LOG_ODDS = 20


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn
    languages: LanguageModel

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_unicode_words(texts)
        log_odds = self.network.log_odds(
            hash_texts(words.vocabulary), words.codes, words.sizes
        )
        return log_odds, self.languages.predict(words)[0]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and return ``doc_id``, ``lang_pred``, ``score`` and ``predicted``.

    Each row of ``docs`` yields one row, scored only on its full ``text``; ``lang`` is used only to train language
    detection. Null and empty texts are scored as texts without words, and duplicate rows get identical scores.
    Labels other than 0 and 1, or without a matching document, are ignored; conflicting labels resolve to 1. With no
    labels, every score is 1/3. A score of exactly 0.5 predicts 1. Extra columns are ignored, and empty input
    returns no rows.
    """
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = store(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    sample = _sample_training_docs(docs, doc_labels, sample_rows, sample_bytes)
    predictions = store(
        predict_log_odds(
            docs.select("doc_id", "text"), fit_toxicity_model(sample)
        ).drop("text")
    )
    holdout_labels = doc_labels.join(
        broadcast(sample.select("doc_id")), "doc_id", "left_anti"
    )
    thresholds = calibrate_thresholds(
        lookup_join(predictions, holdout_labels, ["doc_id"])
    )
    return apply_thresholds(predictions, thresholds).drop("log_odds")


def fit_toxicity_model(sample: DataFrame) -> ToxicityModel:
    """Fit a model on documents with ``lang`` and ``toxic``. Limit ``sample``: its words are collected to the driver."""

    def hash_words(texts: pa.Array) -> list[pa.Array]:
        words = split_unicode_words(texts)
        return [
            pack_lists(
                hash_texts(words.vocabulary).view(np.int64)[words.codes], words.sizes
            )
        ]

    ordered = sample.orderBy(xxhash64("doc_id", "text"))
    examples = (
        add_computed_columns(ordered, ["text"], hash_words, "words array<bigint>")
        .select("words", "toxic")
        .toArrow()
    )
    hashes, sizes = unpack_lists(examples["words"].combine_chunks())
    steps = max(EPOCHS * len(sizes) // BATCH_SIZE, MIN_STEPS)
    network = train_cnn(
        hashes.view(np.uint64), sizes, examples["toxic"].to_numpy(), steps
    )
    return ToxicityModel(network, fit_language_model(sample))


def predict_log_odds(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the predicted ``log_odds`` and detected language (``lang_pred``) for each row's ``text``."""
    return add_computed_columns(
        docs, ["text"], model.assess, "log_odds double, lang_pred string"
    )


def calibrate_thresholds(predictions: DataFrame) -> dict[str, float]:
    """Return, for each ``lang_pred``, the ``log_odds`` at which the probability of ``toxic`` is 0.5.

    This is the shift that minimizes log loss. A standard normal prior keeps it near 0 for languages with few rows.
    """
    clipped = greatest(least("log_odds", lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    binned = (F.round(clipped / HISTOGRAM_BIN_WIDTH) * HISTOGRAM_BIN_WIDTH).alias(
        "log_odds"
    )
    histogram = (
        predictions.groupBy("lang_pred", binned, "toxic").count().toArrow().to_pandas()
    )
    shifts = np.arange(-MAX_LOG_ODDS, MAX_LOG_ODDS, HISTOGRAM_BIN_WIDTH)
    thresholds = {}
    for language, bins in histogram.groupby("lang_pred"):
        margins = (bins["log_odds"].to_numpy() - shifts[:, None]) * (
            2 * bins["toxic"].to_numpy() - 1
        )
        losses = np.logaddexp(0, -margins) @ bins["count"].to_numpy() + shifts**2 / 2
        thresholds[language] = float(shifts[losses.argmin()])
    return thresholds


def apply_thresholds(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Add a calibrated ``score`` (0.5 at the language's threshold) and ``predicted`` (1 if ``score >= 0.5``)."""
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )
    threshold = coalesce(
        try_element_at(threshold_map.cast("map<string, double>"), "lang_pred"), lit(0.0)
    )
    scored = predictions.withColumn("score", 1 / (1 + exp(threshold - col("log_odds"))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_training_docs(
    docs: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated labelled documents in id hash order until the row or byte limit is reached."""
    sort_key = xxhash64("doc_id")
    train_labels = (
        doc_labels.where(pmod(F.hash("doc_id"), CALIBRATION_ONE_IN) != 0)
        .orderBy(sort_key)
        .limit(max_rows)
    )
    candidate_docs = store(
        docs.select("doc_id", "text", "lang").join(broadcast(train_labels), "doc_id")
    )
    sizes = candidate_docs.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(octet_length("text")).alias("size")
    )
    # An unpartitioned window is safe here: it processes one small row for each of at most ``max_rows`` ids.
    running_window = Window.orderBy(sort_key)
    within_limits = (F.sum("rows").over(running_window) <= max_rows) & (
        F.sum("size").over(running_window) <= max_bytes
    )
    eligible = sizes.fillna(0).where(
        (col("size") <= max_bytes) & (col("rows") <= max_rows)
    )
    sampled_ids = (
        eligible.orderBy(sort_key)
        .limit(max_rows)
        .withColumn("fits", within_limits)
        .where("fits")
        .select("doc_id")
    )
    return candidate_docs.join(broadcast(store(sampled_ids)), "doc_id")
