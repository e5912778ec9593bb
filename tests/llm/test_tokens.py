import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_prose, tokenizer_path
from wardlens.llm import tokens
from wardlens.llm.byte_bpe import ByteCodec
from wardlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wardlens.llm.tokenizer_steps import PlainWordEncoder
from wardlens.llm.tokens import TOKEN_ID, WordEncoder

FRAGMENTS = [*"  \n\n\t\r,.'sa1!<", "'ll", "aaaaaaa", "the", "É", "́", " ", " ", "\x85"]
FRAGMENTS += [
    "字",
    "😀",
    "Σ",
    "\x00",
    "\x1c",
    "«",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " " * 9,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)


@cache
def load_tokenizer_json(name):
    return Path(tokenizer_path(name)).read_text()


@cache
def get_encoder(name):
    return WordEncoder(load_tokenizer_json(name))


@cache
def get_codec():
    return ByteCodec(load_tokenizer_json(BYTE_TOKENIZER))


def whole(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def encode_by_word(encoder, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    return [np.frombuffer(ids, TOKEN_ID).tolist() for ids in encoded.to_pylist()]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_word(get_encoder(name), texts) == [
        whole(get_encoder(name), text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_latin_characters_match_full_text_encoding_in_every_word_position(name):
    texts = [f"{c} a{c} {c}a, A{c}{c}.\n{c}, {c}" for c in map(chr, range(0x250))]
    assert encode_by_word(get_encoder(name), texts) == [
        whole(get_encoder(name), text) for text in texts
    ]


def test_fast_path_requires_tokenizer_with_end_of_word_suffix():
    assert PlainWordEncoder.suit(get_encoder(WORD_TOKENIZER).tokenizer)
    assert not PlainWordEncoder.suit(get_encoder(BYTE_TOKENIZER).tokenizer)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 120)
    encoder = WordEncoder(load_tokenizer_json(WORD_TOKENIZER))
    for text in (
        generate_prose(seed % 4) + " x" * seed + "y" * 99 for seed in range(10)
    ):
        assert encode_by_word(encoder, [text]) == [whole(encoder, text)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(load_tokenizer_json(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(config))
    text = "One, two.\nThree"
    assert encode_by_word(encoder, [text]) == [whole(encoder, text)]


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(TEXTS, min_size=1, max_size=6),
    repeats=st.integers(1, 8),
    data=st.data(),
)
def test_concatenating_arbitrary_chunks_matches_full_text_encoding(
    parts, repeats, data
):
    text = "".join(parts) * repeats
    byte_encoder = get_encoder(BYTE_TOKENIZER)
    boundaries = [
        0,
        *sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=5))),
        len(text),
    ]
    chunks = [
        np.array(whole(byte_encoder, text[a:b]), TOKEN_ID)
        for a, b in zip(boundaries, boundaries[1:])
    ]
    assert get_codec().concatenate(chunks).tolist() == whole(byte_encoder, text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300), max_size=20))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ids):
    decoded = (
        get_codec().decode(pa.array([np.array(ids, TOKEN_ID).tobytes()])).to_pylist()
    )
    assert decoded == [
        get_encoder(BYTE_TOKENIZER).tokenizer.decode(ids, skip_special_tokens=False)
    ]
