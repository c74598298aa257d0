"""A text classifier with mean-pooled subword embeddings and a linear softmax layer.

Each text is represented as a bag of words and their 3- to 6-byte n-grams, including word
boundaries, so an unseen misspelling shares most of its embeddings with the correct spelling. The
embeddings and the output layer are trained jointly. The model follows Joulin et al. (2017), with
the subword features of Bojanowski et al. (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartload.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from cartload.llm.words import SPACE, Words, mix_hashes

NGRAM_SIZES = range(3, 7)
KEY_BITS, TEXT_BITS = 39, 24
SLOT_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Embedding size and Adam optimiser hyperparameters.

    `sparsity` is the strength of a penalty that shrinks each embedding towards zero. Without it,
    noise from thousands of benign subwords in a long text would outweigh a single predictive word.
    """

    dimensions: int = 8
    steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 1.0
    sparsity: float = 1e-7
    seed: int = 0


@dataclass(frozen=True)
class Bags:
    """Sparse bag-of-subwords features in CSR layout.

    `rows` holds vocabulary indices and `shares` their relative frequencies. The entries for text i
    are at `offsets[i]:offsets[i + 1]`.
    """

    offsets: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags for the texts at `indices`."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return Bags(lengths_to_offsets(sizes), self.rows[entries], self.shares[entries])

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector for each text."""
        text_indices = offsets_to_row_indices(self.offsets)
        n_texts = len(self.offsets) - 1
        return _sum_by_group(
            text_indices, vectors[self.rows] * self.shares[:, None], n_texts
        )

    def spread_back(self, grads: np.ndarray, vocab_size: int) -> np.ndarray:
        """Backpropagate per-text gradients to vocabulary rows (the transpose of `average`)."""
        return _sum_by_group(
            self.rows,
            grads[offsets_to_row_indices(self.offsets)] * self.shares[:, None],
            vocab_size,
        )


class Vocabulary:
    """Subwords that have an embedding, most predictive first. All others map to the zero vector."""

    def __init__(self, keys: np.ndarray):
        _, first_indices = np.unique(keys >> KEY_BITS - SLOT_BITS, return_index=True)
        self.keys = keys[np.sort(first_indices)]

    def bags(self, texts: pa.Array) -> Bags:
        """Count the in-vocabulary subwords of each full text, normalised by its total subwords."""
        keys = np.append(self.keys, -1)
        slot_to_row = np.full(
            1 << SLOT_BITS, len(self.keys), np.min_scalar_type(len(keys))
        )
        slot_to_row[self.keys >> KEY_BITS - SLOT_BITS] = np.arange(len(self.keys))
        totals = np.zeros(len(texts), np.int64)
        entries = []
        for hashes, offsets in hash_subwords(texts):
            rows = slot_to_row[hashes >> KEY_BITS - SLOT_BITS]
            hits = np.flatnonzero(keys[rows] == hashes)
            entries.append(
                (np.searchsorted(offsets, hits, "right") - 1) * len(keys) + rows[hits]
            )
            totals += np.diff(offsets)
        entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        text_idx, rows = np.divmod(entries, len(keys))
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return Bags(
            offsets,
            rows.astype(np.int32),
            (counts / totals[text_idx]).astype(np.float32),
        )


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per vocabulary subword, and a softmax layer applied to their mean."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the two class probabilities for each text.

        The output layer is linear, so it is applied to the small embedding table before pooling.
        """
        logits = bags.average(self.embeddings @ self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self, bags: Bags, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the weighted cross-entropy gradients for the embeddings, output layer and bias."""
        errors = (self.probabilities(bags) - np.eye(2)[labels]) * weights[:, None]
        vocab_grads = bags.spread_back(errors, len(self.embeddings))
        return [
            vocab_grads @ self.output.T,
            self.embeddings.T @ vocab_grads,
            errors.sum(axis=0),
        ]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each full text."""
        return pa.array(self.probabilities(self.vocabulary.bags(texts))[:, 1])


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash keys of all words and n-grams in chunks, each with its per-text offsets."""
    words = Words.of(texts)
    yield (words.hashes() >> 64 - KEY_BITS).view(np.int64), words.offsets
    text_starts = np.append(words.starts - 1, len(words.data))[words.offsets]
    is_word_byte = words.data != SPACE
    within_word = is_word_byte[1:]
    for size in NGRAM_SIZES:
        for start in range(0, len(within_word), 2 * SLICE_BYTES):
            positions = start + np.flatnonzero(
                within_word[start : start + 2 * SLICE_BYTES]
            )
            keys = mix_hashes(words.bytes_at(positions, size)) >> 64 - KEY_BITS
            yield keys.view(np.int64), np.searchsorted(positions, text_starts)
        within_word = within_word[:-1] & is_word_byte[size - 1 :]


def count_document_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct subword keys and their document frequencies, overall and for label 1."""
    pairs = np.concatenate(
        [
            keys << TEXT_BITS | offsets_to_row_indices(offsets)
            for keys, offsets in hash_subwords(texts)
        ]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    bounds = np.flatnonzero(np.diff(pairs >> TEXT_BITS, prepend=-1, append=-2))
    cum_positives = lengths_to_offsets(labels[pairs & (1 << TEXT_BITS) - 1])[bounds]
    return pairs[bounds[:-1]] >> TEXT_BITS, np.diff(bounds), np.diff(cum_positives)


def train(
    vocabulary: Vocabulary,
    bags: Bags,
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Fit the embeddings and output layer jointly. An empty vocabulary gives the class priors."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(vocabulary.keys), config.dimensions))
    # Initialise with large output weights, since a predictive word contributes little to the mean.
    output = rng.normal(0, 20, (config.dimensions, 2))
    bias = np.log(np.bincount(labels, weights, 2) + [2, 1])
    params = embeddings, output, bias
    model = SubwordModel(vocabulary, *params)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, config.steps + 1) if len(embeddings) else ():
        batch = rng.integers(len(labels), size=config.batch_size)
        batch_weights = weights[batch] / weights[batch].sum()
        grads = model.gradients(bags.take(batch), labels[batch], batch_weights)
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
        grads[0] += config.sparsity * embeddings / (norms + 1e-9)
        step_size = (
            config.learning_rate * (1 - step / config.steps) * np.sqrt(1 - 0.99**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            params, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                step_size * exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq) + 1e-12)
            )
    return model


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in vectors.T], axis=1
    )
