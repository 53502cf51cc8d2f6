"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.records import from_rows

SYLLABLES = {
    "en": "th er on an he in ed nd ing tion ly sh".split(),
    "de": "ch ei sch ung keit ber ge ü ö pf tz ach".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ль".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "12 34 -- !!",
    "  two  spaces\tand a tab \r\n trailing ",
    "It's <|endoftext|> and <s> we'll see</s>",
    "ÉLAN İstanbul ǅ ß ﬁne e\u0301 ▁mark\u00a0gap\u3000wide\x00nul\x1c",
    "漢字かな交じり文。😀👩‍👩‍👧 مرحبا ١٢٣",
]


def words(rng: random.Random, num_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(words(rng, num_words, language))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert up to ``num_edits`` words."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**9)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: str = "doc_id bigint, text string",
) -> DataFrame:
    return from_rows(spark, list(rows), columns).repartition(3)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_split_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
