"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecensus.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x7f\x85\xa0   　",
    *"aZ09'.é²中😀́",
    "  ",
    "'s",
    "'ll",
    " the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer, end_id=1, id_bytes=2)


def encode_texts(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded.to_pylist()]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, plain_ids, texts):
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_encoding_matches_reference_for_low_code_points_in_and_around_words(
    encoder, plain_ids
):
    texts = [
        f"{char}the{char}re {char}ing {char}{char} \n{char}"
        for char in map(chr, range(0x3100))
    ]
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_special_tokens_can_be_encoded_as_literal_text(encoder, tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    text = "a  <|endoftext|>'s"
    reference.encode_special_tokens = True
    literal_encoder = Encoder(
        read_tokenizer("byte_bpe_50k.json", specials_as_text=True), end_id=1, id_bytes=2
    )
    assert (
        encode_texts(literal_encoder, [text])
        == [[*reference.encode(text).ids, 1]]
        != encode_texts(encoder, [text])
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    texts = ["It's  a Test, né?", "", "two\nlines"]
    expected = [
        result.ids
        for result in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(Encoder(tokenizer_json, end_id=1, id_bytes=4), texts) == [
        [*ids, 1] for ids in expected
    ]
