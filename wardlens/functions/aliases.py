"""Key pseudonymization that can only be reversed with the secret."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    conv,
    lit,
    sha2,
    shiftleft,
    shiftright,
    substring,
    try_add,
    when,
)

_MAX_LONG = 2**63 - 1
_FEISTEL_ROUNDS = list(range(10))


def alias_of(key: Column, secret: str) -> Column:
    """Map a positive ``key`` to a different positive key, with no collisions.

    A SHA-256 Feistel network defines a secret cyclic ordering of all keys, and each key's pseudonym
    is its successor in that cycle. The query plan contains a digest of the secret, so treat Spark's
    logs as being as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    digest = sha256(secret.encode()).hexdigest()

    def next_in_cycle(value: Column) -> Column:
        next_position = coalesce(
            try_add(_feistel(value, digest, _FEISTEL_ROUNDS), lit(1)), lit(0)
        )
        return _feistel(next_position, digest, _FEISTEL_ROUNDS[::-1])

    # Zero is part of the cycle but is not a valid key, so skip it.
    pseudonym = next_in_cycle(key)
    return when(pseudonym != 0, pseudonym).otherwise(next_in_cycle(lit(0)))


def _feistel(value: Column, digest: str, rounds: list[int]) -> Column:
    """Apply Feistel rounds to a 63-bit integer.

    Each round XORs one half with a hash of the other half and is its own inverse.
    """

    def apply_round(acc: Column, round_index: Column) -> Column:
        updates_low_half = round_index % 2 == 0
        other_half = when(updates_low_half, shiftright(acc, 32)).otherwise(
            acc.bitwiseAND(2**32 - 1)
        )
        round_hash = sha2(concat_ws(":", lit(digest), round_index, other_half), 256)
        low_mask = conv(substring(round_hash, 1, 8), 16, 10).cast("long")
        high_mask = shiftleft(shiftright(low_mask, 1), 32)
        return acc.bitwiseXOR(when(updates_low_half, low_mask).otherwise(high_mask))

    return aggregate(lit(rounds), value.cast("long"), apply_round)
