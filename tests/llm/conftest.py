from __future__ import annotations

import math
import random

import pytest

from tablewright.llm.inputs import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import write_dataset


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write synthetic corpus datasets with nulls, empty values, ties and duplicates, and return their directory."""
    output_dir = tmp_path_factory.mktemp("odd corpus")
    passage = random_text(random.Random(1), 30)
    texts = [*EDGE_CASE_TEXTS, passage, passage, f"{passage.upper()} and more"]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.3],
        [1.0, 0.7],
    ]
    benchmark_texts = [None, "", "Two spaces", passage, passage]
    rows_by_dataset = {
        DOCUMENTS: [
            {"doc_id": n, "text": text, "lang": "en" if n % 3 else None}
            for n, text in enumerate(texts)
        ],
        LABELS: [{"doc_id": n, "toxic": (0, 1, None)[n % 3]} for n in range(20)],
        BENCHMARK: [
            {"item_id": n, "text": text}
            for n, text in enumerate(benchmark_texts, start=6)
        ],
        EMBEDDINGS: [
            {"vec_id": -n, "embedding": vec, "label": n // 9 or None}
            for n, vec in enumerate(vectors * 3)
        ],
        PAGES: [
            {"page_id": -n, "url": text, "html": text}
            for n, text in enumerate(texts * 2)
        ],
    }
    for dataset, rows in rows_by_dataset.items():
        write_dataset(output_dir, dataset, rows)
    return str(output_dir)
