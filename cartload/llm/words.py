"""Vectorized word tokenization and hashing for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartload.llm.batches import (
    to_arrow_array,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)

SPACE = ord(" ")

# Translation tables that map delimiter bytes to spaces and lowercase ASCII letters.
# Non-ASCII bytes are always treated as word characters.
ALPHANUMERIC = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()
NON_BLANK = bytes(SPACE if bytes([b]).isspace() else b for b in range(256)).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hashes(hashes: np.ndarray, values: np.ndarray | int = 0) -> np.ndarray:
    """Mix `values` into unsigned 64-bit hashes so that every input bit affects the high bits."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word i is `data[starts[i]:ends[i]]`, with a space on either side.
    The words of text t are those from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = ALPHANUMERIC) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        raw, bounds = get_text_buffers(texts)
        padded = np.insert(raw, bounds[:-1], SPACE).tobytes() + b" " * 16
        data = np.frombuffer(padded.translate(translation_table), np.uint8)
        is_word_byte = data != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    def bytes_at(
        self, positions: np.ndarray, byte_counts: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[positions] & _LOW_BYTE_MASKS[byte_counts]

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        lengths = self.ends - self.starts
        byte_counts = np.minimum(lengths, 8)
        prefix_hashes = mix_hashes(
            self.bytes_at(self.starts, byte_counts)
        ) + lengths.view(np.uint64)
        return mix_hashes(
            prefix_hashes, self.bytes_at(self.ends - byte_counts, byte_counts)
        )

    def joined(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each span of `counts` words with single spaces. Spans must not be empty."""
        word_indices = concat_ranges(start_indices, counts)
        span_offsets = lengths_to_offsets(counts)
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        lengths[span_offsets[1:] - 1] -= 1
        data = self.data[concat_ranges(self.starts[word_indices], lengths)]
        return to_arrow_array(
            data, lengths_to_offsets(lengths)[span_offsets], pa.string()
        )
