"""Tokenization from a ``tokenizers`` file, with a per-worker cache of encoded words.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can
shuffle, hash and concatenate them without per-id work. Unpack with ``numpy.frombuffer(ids, TOKEN_ID)``.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_at_mask,
)
from wardlens.llm.tokenizer_steps import PlainWordEncoder, encodes_words_independently
from wardlens.sources.folders import Folder

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 48
_WORDS_PER_CALL = 4096

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# UTF-8 encodes the letters U+00C0 to U+00FF as this lead byte plus one continuation byte.
_LATIN_LEAD = 0xC3
_ENDS_LATIN_LETTER = np.array(
    [b >> 6 == 2 and chr(b + 0x40).isalpha() for b in range(256)]
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition, whose size depends only on its vocabulary.

    A path without a URI scheme refers to a local file on the submitting machine.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    folder, _, name = uri.rpartition("/")
    return spark.sparkContext.broadcast(Folder(spark, folder).read_text(name))


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> WordEncoder:
    """Return this worker's encoder, so that its word cache is reused across tasks."""
    return WordEncoder(definition)


class WordEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    If the tokenizer splits on words and punctuation before merging, each word is encoded
    independently and its ids are cached. Otherwise texts are encoded in full.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _WIDE_SPACE_LEADS + [t.content.encode()[0] for t in added_tokens]
        ] = False
        self._by_word = encodes_words_independently(self.tokenizer)
        self._plain = (
            PlainWordEncoder(self.tokenizer)
            if PlainWordEncoder.suit(self.tokenizer)
            else None
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the token ids of each text, appending ``end_id`` if given. Texts must not be null."""
        ids = self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        if end_id is None:
            return ids
        return pc.binary_join_element_wise(
            ids, np.array(end_id, TOKEN_ID).tobytes(), b""
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Split texts into words and encode them through the cache.

        Splits fall before the last space or newline of a run, and between a letter and a comma or period.
        """
        data, offsets = flatten_bytes(texts)
        is_word_start = (data == ord(" ")) | (data == ord("\n"))
        is_word_start[offsets[offsets > 0] - 1] = False
        space_indices = np.flatnonzero(is_word_start)
        is_word_start[space_indices] = self._opens_word[data[space_indices + 1]]
        punct_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        lead, prev = (data.take(punct_indices - lag, mode="clip") for lag in (2, 1))
        is_word_start[punct_indices] = _IS_ASCII_LETTER[prev] | (
            (lead == _LATIN_LEAD) & _ENDS_LATIN_LETTER[prev]
        )

        words, word_offsets = split_at_mask(data, offsets, is_word_start)
        dict_array = words.dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return to_binary_array(ids, id_offsets[word_offsets])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct ``words`` in the LRU cache, encoding any misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        take_indices = np.full(len(words), -1)
        take_indices[word_indices[is_hit]] = np.flatnonzero(is_hit)
        is_miss = take_indices < 0
        take_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(words.filter(is_miss))]
        ).take(take_indices)

        is_cacheable = pc.less_equal(pc.binary_length(words), _LONGEST_REMEMBERED)
        retained_indices = np.flatnonzero(~is_hit)[
            : max(0, _REMEMBERED_WORDS - len(words))
        ]
        self._words = pa.concat_arrays(
            [words.filter(is_cacheable), self._words.take(retained_indices)]
        )
        self._ids = pa.concat_arrays(
            [ids.filter(is_cacheable), self._ids.take(retained_indices)]
        )
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        if self._plain is None:
            return self._encode_whole(words)
        is_plain = self._plain.among(words)
        plain_ids, offsets = self._plain.encode(words.filter(is_plain))
        other_ids = self._encode_whole(words.filter(~is_plain))
        take_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [to_binary_array(plain_ids.astype(TOKEN_ID), offsets), other_ids]
        ).take(take_indices)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).cast(pa.string())
            inputs = batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
            parts.append(
                to_binary_array(flat_ids, sizes_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(parts)
