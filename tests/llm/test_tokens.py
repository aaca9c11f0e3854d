from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import assert_same_rows, generate_text, table, with_edge_case_rows
from tillroll.llm import tokens
from tillroll.llm.tokens import Encoder, count_tokens, resolve_tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *" \n\t\r.,'sA1é漢🙂▁\u00a0\u0085\u2003\u2028\u3000\u0301\x1c\x00",
    "  ",
    "the",
    " of",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_bytes(), Path(name).suffix)


def encode_to_lists(text_encoder, texts):
    ids, offsets = text_encoder.ids(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert encode_to_lists(encoder(name), texts) == [
        library(name)(text) for text in texts
    ]


@pytest.mark.parametrize("name", FILES)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = with_edge_case_rows(
        [
            "It's a test.\n\nAnd  <|endoftext|> more ",
            generate_text(1, 30_000),
            "x" * 20_000,
        ]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(table(spark, rows), resolve_tokenizer_path(name), batch_bytes=300),
        expected,
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    for seed in range(5):
        assert encode_to_lists(encoder(FILES[0]), [generate_text(seed, 200)]) == [
            library(FILES[0])(generate_text(seed, 200))
        ]


def test_tokenizer_without_safe_split_points_encodes_full_text():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILES[0]))
    tokenizer.normalizer = normalizers.Prepend("start")
    assert encode_to_lists(
        Encoder(tokenizer.to_str().encode(), ".json"), ["one two"]
    ) == [tokenizer.encode("one two").ids]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(table(spark, []), resolve_tokenizer_path(FILES[0])).count() == 0
