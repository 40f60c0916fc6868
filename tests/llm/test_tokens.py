import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import tokens
from rollbook.llm.arrays import text_slices
from rollbook.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_ROWS, generate_sentence

TEXT_FRAGMENTS = [
    *" \t\n\x0b\r\x1c\x85\xa0^'.,7ΣİJ̌́",
    "s",
    "word",
    "Word",
    "<|endoftext|>",
    "😀",
    "한",
]


def encode_to_lists(encoder, texts):
    result = encoder.encode(pa.array(texts, pa.string()))
    return [result.ids[start:stop].tolist() for start, stop in pairwise(result.offsets)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join)
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encode_to_lists(encoder, texts) == [encode(text) for text in texts]


def test_word_cache_eviction_bounds_size_and_preserves_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 400)
    encoder = Encoder()
    for text in (generate_sentence(seed, 300) for seed in range(6)):
        assert encode_to_lists(encoder, [text]) == [encode(text)]
        assert 0 < len(encoder._words) <= 700


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(Encoder(path), texts) == [
        encoding.ids for encoding in expected
    ]


def test_text_slices_respect_byte_limit_except_for_single_oversized_text():
    texts = pa.array(["ab", "", "cd", "longer than that", "é", "é", "é"])
    assert [(part.start, part.stop) for part in text_slices(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
