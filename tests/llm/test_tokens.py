"""Test that encoding text in segments yields the same token IDs as encoding the full text."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from waymarts.llm import tokens
from waymarts.llm.tokens import Encoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *"abZ07.,!<|>=_'éΣİ😀日—",
    # Characters that Unicode normalisation composes, decomposes or reorders.
    *"\u0301\u0338\u0323\u0344\u0958\u1100\u1161\u212b",
    *["'s", "'re", "the", "<|endoftext|>", "<|startoftext|>", "\n\n", "..."],
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
    ]


def assert_same_ids(tokenizer: Tokenizer, texts: list[str], batch_size: int) -> None:
    encoder = Encoder(tokenizer.to_str(), end_id=1)
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        expected = [
            [*encoding.ids, 1]
            for encoding in tokenizer.encode_batch(batch, False, False)
        ]
        assert [
            ids.tolist() for ids in encoder.encode([t.encode() for t in batch])
        ] == expected


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(request.param)))


def test_token_ids_match_full_text_encoding(tokenizer):
    assert_same_ids(
        tokenizer,
        [*random_texts(20_000), *(d.text or "" for d in EDGE_CASE_DOCUMENTS)],
        5_000,
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_MEMO_BYTES", 2_000)
    assert_same_ids(tokenizer, ["", " ", "a", *random_texts(300)], 1)


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer, random_texts(500), 100)
