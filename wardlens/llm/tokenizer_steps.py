"""Tokenizer config checks for per-word encoding, and a fast path for plain Latin words."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_BYTE_TO_CHAR = {byte: character for character, byte in CHAR_TO_BYTE.items()} | {
    ord(" "): " "
}

# Tokenizer steps whose output for a word does not depend on its position in the text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_STEP = {"type": "ByteLevel", "add_prefix_space": False}
_BYTE_LEVEL_REGEX_STEP = _BYTE_LEVEL_STEP | {"use_regex": True}
_LOWERCASE_STEP = {"type": "Lowercase"}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE_STEP,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The steps above never split words matching this pattern, and change only their case.
_PLAIN_WORD_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether encoding words and punctuation separately matches encoding the full text."""
    first_step, *other_steps = _get_stage_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [{}]
    return (
        all(
            step in _WORD_NORMALIZERS
            for step in _get_stage_steps(tokenizer.normalizer, "normalizers")
        )
        and (
            _matches_settings(first_step, _WORD_SPLIT_STEP)
            or _matches_settings(first_step, _BYTE_LEVEL_REGEX_STEP)
        )
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class PlainWordEncoder:
    """Fast path that passes Latin-letter words directly to a BPE model with an end-of-word suffix.

    In ``tokenizers``, normalising and pre-tokenizing a word costs several times more than its merges.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(" ")
        self._lowers = _LOWERCASE_STEP in _get_stage_steps(
            tokenizer.normalizer, "normalizers"
        )
        vocabulary = self._merger.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True

    @staticmethod
    def suit(tokenizer: Tokenizer) -> bool:
        """Return whether the fast path gives the same ids as ``tokenizer`` and can detect word ends."""
        pre_tokenizers = _get_stage_steps(tokenizer.pre_tokenizer, "pretokenizers")
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            encodes_words_independently(tokenizer)
            and len(pre_tokenizers) == 2
            and all(
                map(
                    _matches_settings,
                    pre_tokenizers,
                    (_WORD_SPLIT_STEP, _BYTE_LEVEL_STEP),
                )
            )
            and suffix == "</w>"
            and all(
                tokenizer.token_to_id(byte + suffix) is not None
                for byte in CHAR_TO_BYTE
            )
            and not any(
                token.normalized or token.content.isalpha() for token in added_tokens
            )
        )

    @staticmethod
    def among(words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the ``words`` that are eligible for the fast path."""
        matches = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)
        return matches.to_numpy(zero_copy_only=False)

    def encode(
        self, words: pa.Array, words_per_line: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain ``words`` and return a flat array of token ids with per-word offsets."""
        trimmed = pc.ascii_ltrim_whitespace(words.cast(pa.string()))
        grouped = pa.ListArray.from_arrays(
            [*range(0, len(words), words_per_line), len(words)], trimmed
        )
        lines = pc.binary_join(grouped, " ").to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._encode_line, lines)), np.uint32)
        return ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)

    def _encode_line(self, line: str) -> list[int]:
        data = (line.lower() if self._lowers else line).encode()
        (encoding,) = self._merger.encode_batch_fast(
            [data.decode("latin-1").translate(_BYTE_TO_CHAR)]
        )
        return encoding.ids


def _matches_settings(step: dict, known: dict) -> bool:
    return step | known == step


def _get_stage_steps(stage: object, steps_key: str) -> list[dict]:
    """Return the settings of each step in a tokenizer stage, which may be ``None`` or a sequence."""
    if stage is None:
        return []
    settings = json.loads(stage.__getstate__())
    return settings.get(steps_key, [settings])
