"""Executor-side helpers for decoding and concatenating byte-level BPE token ids."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import to_binary_array, flatten_bytes, flatten_numbers
from wardlens.llm.tokenizer_steps import CHAR_TO_BYTE
from wardlens.llm.tokens import TOKEN_ID, get_encoder

_MIN_MARGIN = 8


def require_byte_level(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is a byte-level BPE that preserves the exact text."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "a byte-level BPE without normalizer or prefix space is required"
        )


@lru_cache(maxsize=1)
def get_byte_codec(definition: str) -> ByteCodec:
    return ByteCodec(definition)


class ByteCodec:
    def __init__(self, definition: str) -> None:
        self._tokenizer = get_encoder(definition).tokenizer
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        token_bytes = [
            _token_to_bytes(self._tokenizer.id_to_token(id_) or "")
            for id_ in range(vocab_size)
        ]
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self._starts_inside_character = [
            b"\x80" <= token[:1] < b"\xc0" for token in token_bytes
        ]
        # The margin must cover the longest added token, since one may be split across two parts.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._first_margin = max(
            [_MIN_MARGIN, *(len(t.content.encode()) for t in added_tokens)]
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Unknown ids are dropped; invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_numbers(encoded, TOKEN_ID)
        data, byte_offsets = self._spell(np.minimum(ids, len(self._spellings) - 1))
        texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def concatenate(self, parts: list[np.ndarray]) -> np.ndarray:
        """Build a text's encoding by merging the encodings of its consecutive ``parts`` pairwise."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self._join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling it until its outer margins are unchanged.

        A token sequence is the BPE encoding of its text if and only if every adjacent pair is. Once
        the margins match, every pair comes from ``left``, ``right`` or the window, so all are valid.
        """
        margin = self._first_margin
        while True:
            start = max(len(left) - 2 * margin, 0)
            end = min(2 * margin, len(right))
            while start > 0 and self._starts_inside_character[left[start]]:
                start -= 1
            while end < len(right) and self._starts_inside_character[right[end]]:
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            text = self._spell(old_ids)[0].tobytes().decode()
            new_ids = np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
            )
            left_matches = start == 0 or np.array_equal(
                old_ids[:margin], new_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                old_ids[-margin:], new_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            margin *= 2

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(self._spellings.take(ids))


def _token_to_bytes(token: str) -> bytes:
    if all(character in CHAR_TO_BYTE for character in token):
        return bytes(CHAR_TO_BYTE[character] for character in token)
    return token.encode()
