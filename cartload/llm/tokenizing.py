"""Tokenize texts with the tokenizers library, encoding each distinct word only once.

A BPE tokenizer pre-tokenizes text with a regex and never merges across the resulting boundaries.
Common patterns always split between a letter or digit and any following ASCII whitespace or
punctuation. Texts are split at those boundaries, and the token ids of each distinct part are
reused for all its occurrences.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartload.llm.batches import (
    to_arrow_array,
    lengths_to_offsets,
    iter_batch_slices,
    get_text_buffers,
)

# Token id columns are binary: packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

GROUP_BYTES = 16 << 20
CACHE_BYTES = 24 << 20
PARTS_PER_CALL = 128

# If splitting this text changes its token ids, fall back to tokenizing whole texts.
PROBE_TEXT = (
    "It's 1,234.5 km:  don't  stop!\n\nCafé (déjà-vu), x_y\tпривет, 你好 <s> end. "
)

_BYTES = np.arange(256)
_ASCII_ALNUM = np.array([byte < 128 and chr(byte).isalnum() for byte in _BYTES])
_ASCII_BREAK = (_BYTES < 128) & ~_ASCII_ALNUM
# Lookup table, indexed by UTF-8 bytes, of two-byte letters that remain letters when lowercased.
_TWO_BYTE_LETTER = np.zeros(1 << 16, bool)
_TWO_BYTE_LETTER[
    [
        int.from_bytes(chr(code).encode())
        for code in range(128, 2048)
        if chr(code).lower().isalpha()
    ]
] = True


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated token ids for a batch. Document i is at `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer and the end-of-document token id.

    Special token strings are encoded as ordinary text, so a document cannot inject control tokens.
    """

    shared: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Encoder":
        """Load and broadcast a tokenizer JSON file (a few MB) from `folder` or $TOKENIZER_DIR."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(spark.sparkContext.broadcast({"definition": definition}), end_id)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
        """Tokenize a partition (`doc_id`, non-null `text`) in order, one slice at a time."""
        for group in _group_slices(iter_batch_slices(batches)):
            encoded = self._workers_tokenizer().encode(
                [batch["text"] for batch in group]
            )
            for batch, (ids, offsets) in zip(group, encoded, strict=True):
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield TokenBatch(
                    batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
                )
            pa.default_memory_pool().release_unused()

    def _workers_tokenizer(self) -> "_MemoTokenizer":
        # Python workers reuse broadcast values across tasks, so a cache stored there persists too.
        worker_state = self.shared.value
        return worker_state.setdefault(
            "tokenizer", _MemoTokenizer(worker_state["definition"])
        )


class _MemoTokenizer:
    """A per-worker tokenizer that caches encoded parts up to `CACHE_BYTES`, without eviction."""

    def __init__(self, definition: str):
        self.definition = definition
        self.parts = pa.array([""])
        self.ids = pa.array([[]], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def allows_cuts(self) -> bool:
        if any(
            not token.special
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        texts = [PROBE_TEXT, *_split_texts(pa.array([PROBE_TEXT]), True)[0].to_pylist()]
        unsplit, *parts = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return unsplit.ids == [token for part in parts for token in part.ids]

    def encode(
        self, text_slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each slice."""
        parts, counts = zip(
            *(_split_texts(texts, self.allows_cuts) for texts in text_slices)
        )
        _, *dict_chunks = (
            pa.chunked_array([self.parts, *parts]).dictionary_encode().chunks
        )
        distinct = dict_chunks[-1].dictionary
        ids_by_part = pa.concat_arrays(
            [self.ids, self._encode_parts(distinct[len(self.parts) :])]
        )
        if distinct.nbytes + ids_by_part.nbytes <= CACHE_BYTES:
            self.parts, self.ids = distinct, ids_by_part
        for chunk, count in zip(dict_chunks, counts, strict=True):
            ids = ids_by_part.take(chunk.indices)
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[
                lengths_to_offsets(count)
            ].astype(np.int64)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts in concatenated runs for speed, then map the ids back to parts by offset."""
        data, offsets = get_text_buffers(parts)
        char_offsets = lengths_to_offsets(pc.utf8_length(parts).to_numpy())
        can_concat = _is_split_point(data, offsets) & self.allows_cuts
        can_concat[::PARTS_PER_CALL] = False
        ids = [np.empty(0, ID_TYPE)]
        token_starts = [np.empty(0, np.int64)]
        for first, end in pairwise(np.flatnonzero(~can_concat)):
            run_text = data[offsets[first] : offsets[end]].tobytes().decode()
            encoding = self.tokenizer.encode(run_text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, ID_TYPE))
            rel_starts = np.array([start for start, _ in encoding.offsets], np.int64)
            token_starts.append(
                np.minimum(rel_starts + char_offsets[first], char_offsets[end] - 1)
            )
        id_offsets = np.searchsorted(np.concatenate(token_starts), char_offsets).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(ids))


def _group_slices(
    batch_slices: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    group, n_bytes = [], 0
    for batch in batch_slices:
        group.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= GROUP_BYTES:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group


def _split_texts(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened parts and the part count per text (at least one, possibly empty)."""
    data, offsets = get_text_buffers(texts)
    is_delimiter = np.append(_ASCII_BREAK[data], False) & split_words
    is_delimiter[offsets] = False
    split_points = np.flatnonzero(is_delimiter)
    split_points = split_points[_ends_word(data, split_points)]
    insert_indices = np.searchsorted(split_points, offsets)
    parts = to_arrow_array(
        data, np.insert(split_points, insert_indices, offsets), pa.string()
    )
    return parts, np.diff(insert_indices) + 1


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mask = (positions > 0) & (positions < len(data))
    inner_positions = positions[mask]
    mask[mask] = _ASCII_BREAK[data[inner_positions]] & _ends_word(data, inner_positions)
    return mask


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    return (
        _ASCII_ALNUM[last_byte]
        | _TWO_BYTE_LETTER[lead_byte.astype(np.uint16) << 8 | last_byte]
    )
