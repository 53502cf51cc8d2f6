"""Dataset definitions and shared settings for the training corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tablewright.sources.dataset import Dataset


class CorpusDataset(Dataset):
    """A dataset read without schema enforcement, since producers may add columns or use other numeric widths."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.parquet(self.path(data_dir))


DOCUMENTS = CorpusDataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = CorpusDataset(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
PAGES = CorpusDataset("pages", "page_id bigint, url string, html string")
BENCHMARK = CorpusDataset("benchmark", "item_id bigint, text string")
LABELS = CorpusDataset("labels", "doc_id bigint, toxic int")

BYTE_PAIR_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Each rule is a host and a path prefix.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split excluded from training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True)).alias(
        "held_out"
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str = "") -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename
