"""Test byte-pair encoding and token counts against tiktoken and SentencePiece."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import bpe, token_counts
from tablewright.llm.bpe import (
    BytePairTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tablewright.llm.inputs import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from tablewright.llm.token_counts import (
    PieceCounter,
    count_tokens,
    build_pretoken_vocabulary,
    split_pretokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text
from tests.support import collect_multiset, collect_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aeht s'1\n\r\t.é▁漢😀") | st.characters(max_codepoint=0x500),
    max_size=200,
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.load(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library_encoding(tokenizer):
    return to_tiktoken_encoding(tokenizer)


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.load(resolve_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def library_pieces(counter):
    return sentencepiece.SentencePieceProcessor(model_proto=counter.model)


def to_tiktoken_encoding(tokenizer: BytePairTokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def encode_to_ids(tokenizer: BytePairTokenizer, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=60)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_token_ids_match_tiktoken(tokenizer, library_encoding, texts):
    assert encode_to_ids(tokenizer, texts) == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_token_ids_match_tiktoken_for_long_words(tokenizer, library_encoding):
    letters = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    texts = [
        letters,
        " " + "a" * 100_001,
        "x" + "ab" * 9000,
        "=" * 5003,
        " " * 3000 + "a",
        "漢字" * 2000,
    ]
    assert encode_to_ids(tokenizer, texts) == list(
        map(library_encoding.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(4))
def test_windowed_encoding_matches_tiktoken_for_random_merge_ranks(monkeypatch, seed):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 8)
    monkeypatch.setattr(bpe, "ROWS_PER_QUERY", 500)
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(150)
    )
    custom_tokenizer = BytePairTokenizer(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([n]) for n in range(256)), *merged_tokens]
            )
        }
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 50))) for _ in range(25)]
    assert encode_to_ids(custom_tokenizer, texts) == list(
        map(to_tiktoken_encoding(custom_tokenizer).encode_ordinary, texts)
    )


def test_encode_and_decode_round_trips_edge_case_rows(
    spark, tokenizer, library_encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        random_text(random.Random(1), 4000) * 100,
    ]
    docs_df = make_df(
        spark,
        [(None, text, "old", 1) for text in texts],
        "doc_id int, text string, n_tokens string, ids int",
    )
    single_pass_df = encode_and_decode(docs_df, tokenizer)
    for text, ids, count, decoded in collect_tuples(
        single_pass_df.select("text", "token_ids", "n_tokens", "decoded")
    ):
        assert np.frombuffer(ids, "<u4").tolist() == library_encoding.encode_ordinary(
            text or ""
        )
        assert (count, decoded) == (len(ids) // 4, (text or "").encode())
    assert collect_multiset(
        decode_tokens(encode_texts(docs_df, tokenizer), tokenizer).select(
            *single_pass_df.columns
        )
    ) == collect_multiset(single_pass_df)
    assert encode_and_decode(docs_df.limit(0), tokenizer).count() == 0


def test_out_of_vocabulary_ids_decode_to_null(tokenizer):
    valid_id = tokenizer.ranks[b"a"].to_bytes(4, "little")
    packed_ids = pa.array(
        [valid_id * 2, valid_id + b"\xff" * 4, b"\xff" * 4, b"cut", None, valid_id]
    )
    assert tokenizer.decode(packed_ids) == [b"aa", None, None, None, b"", b"a"]


@settings(max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretoken_piece_counts_sum_to_text_token_count(counter, library_pieces, texts):
    pretokens = split_pretokens(pa.array(texts))
    piece_counts = np.array(counter.count(pretokens.vocabulary))[pretokens.codes]
    assert np.bincount(pretokens.owners, piece_counts, len(texts)).tolist() == list(
        map(len, library_pieces.encode(texts))
    )


@pytest.mark.parametrize("frequent", [0, 30, 100_000])
def test_token_counts_match_sentencepiece_for_any_frequent_pretoken_limit(
    spark, counter, library_pieces, monkeypatch, frequent
):
    monkeypatch.setattr(token_counts, "FREQUENT_PRETOKENS", frequent)
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "z" * 50_000,
                random_text(rng, 3000) * 120,
                *(random_text(rng, 40) for _ in range(20)),
            ]
        )
    ]
    rows += [
        (50, "a repeated row"),
        (50, "a repeated row"),
        (50, "same id"),
        (None, "no id"),
        (None, "nor here"),
    ]
    docs_df = make_df(
        spark, [(*row, 1) for row in rows], "doc_id bigint, text string, uses int"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_pieces.encode(text or "")))
        for doc_id, text in set(rows)
    ]
    assert collect_multiset(count_tokens(docs_df, counter)) == dict.fromkeys(
        expected, 1
    )


def test_pretoken_vocabulary_is_distinct_and_empty_table_has_no_counts(spark, counter):
    docs_df = make_df(spark, [(1, "the  the"), (2, "the "), (3, "the")])
    assert collect_multiset(build_pretoken_vocabulary(docs_df, counter)) == {
        (" the", 3, 1): 1,
        ("  the", 1, 2): 1,
        (" ", 1, 1): 1,
    }
    assert count_tokens(make_df(spark, []), counter).count() == 0
