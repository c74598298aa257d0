"""Directly addressable codes: variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of the values that need one, and so on. A level's continuation
bitmap marks the values that have more chunks. A value's rank (the number of set bits before it) is
its index in the next level. See Brisaboa, Ladra and Navarro (2013).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BITS = (8, 4, 4, 8, 8)
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


class Level(NamedTuple):
    """`size` chunks of `bits` bits, their continuation bitmap, and ranks sampled every 512 bits."""

    bits: int
    size: int
    chunks: bytes
    continues: bytes
    ranks: bytes


LEVEL_DDL = "struct<bits int, size long, chunks binary, continues binary, ranks binary>"


def check_chunk_bits(chunk_bits: Sequence[int]) -> None:
    """Raise ValueError if chunks would cross byte boundaries or do not total 32 bits."""
    if any(bits not in (1, 2, 4, 8) for bits in chunk_bits) or sum(chunk_bits) != 32:
        raise ValueError(
            f"chunks must have 1, 2, 4 or 8 bits and add up to 32: {chunk_bits}"
        )


def encode(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> list[Level]:
    """Encode unsigned 32-bit values into levels. The last level has no continuation bitmap."""
    levels = []
    for bits in chunk_bits:
        chunks = _pack(values, bits)
        high_bits = values >> bits
        has_more = high_bits != 0
        if not has_more.any():
            return [*levels, Level(bits, len(values), chunks, b"", b"")]
        bitmap = np.packbits(
            np.pad(has_more, (0, -len(values) % BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, WORDS_PER_BLOCK)
            .sum(axis=1)
        )
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        levels.append(
            Level(bits, len(values), chunks, bitmap.tobytes(), ranks.tobytes())
        )
        values = np.compress(has_more, high_bits)
    raise ValueError(f"a value needs more than {sum(chunk_bits)} bits")


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order, without rank lookups."""
    values = _unpack(levels[-1])
    for level in reversed(levels[:-1]):
        bitmap = np.frombuffer(level.continues, np.uint8)
        continuation_indices = np.flatnonzero(
            np.unpackbits(bitmap, bitorder="little").view(bool)
        )
        high_bits = np.zeros(level.size, "<u4")
        high_bits[continuation_indices] = values << level.bits
        values = high_bits | _unpack(level)
    return values


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at `indices`. Each reads one chunk, rank and bitmap block per level."""
    values = np.zeros(len(indices), "<u4")
    pending, shift = np.arange(len(indices)), 0
    for level in levels:
        byte, bit = np.divmod(indices * level.bits, 8)
        chunks = (
            np.frombuffer(level.chunks, np.uint8)[byte] >> bit & (1 << level.bits) - 1
        )
        values[pending] |= (chunks << shift).astype("<u4")
        if level.continues:
            has_more = (
                np.frombuffer(level.continues, np.uint8)[indices // 8] >> indices % 8
                & 1
                == 1
            )
            pending = pending[has_more]
            indices = _rank(level, indices[has_more])
            shift += level.bits
    return values


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    block, bit = np.divmod(indices, BLOCK_BITS)
    words = np.frombuffer(level.continues, "<u8").reshape(-1, WORDS_PER_BLOCK)[block]
    prefix_bits = np.clip(bit[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64)
    masks = np.array([(1 << count) - 1 for count in range(65)], np.uint64)[prefix_bits]
    rank_in_block = np.bitwise_count(words & masks).sum(axis=1, dtype=np.int64)
    return np.frombuffer(level.ranks, "<u4")[block] + rank_in_block


def _pack(values: np.ndarray, bits: int) -> bytes:
    chunks_per_byte = 8 // bits
    chunks = np.pad(
        values.astype(np.uint8) & (1 << bits) - 1, (0, -len(values) % chunks_per_byte)
    )
    shifted = [chunks[i::chunks_per_byte] << i * bits for i in range(chunks_per_byte)]
    return np.bitwise_or.reduce(shifted).tobytes()


def _unpack(level: Level) -> np.ndarray:
    packed = np.frombuffer(level.chunks, np.uint8)
    chunks = [
        packed >> shift & (1 << level.bits) - 1 for shift in range(0, 8, level.bits)
    ]
    return np.stack(chunks, axis=1).ravel()[: level.size].astype("<u4")
