"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector sums the hashed embeddings of the word and several of its prefixes, which handles
unseen inflections and limits the impact of hash collisions. Filters of several widths are convolved
over the vectors, and k-max pooling keeps each filter's top two activations to distinguish isolated
words from repeated use. A logistic output layer maps the pooled activations to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from clickloom.llm.words import hash_words

NUM_BUCKETS = 2**20
PREFIX_LENGTHS = (None, 3, 4, 5, 6, 7)
EMBEDDING_DIM = 4
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOL_TOP_K = 2

_NUM_FILTERS = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# All filters are stored at the maximum width; this mask zeroes the taps past each filter's width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
)[:, :, None]
# Padding maps to an extra all-zero embedding and stops windows from spanning two texts.
_PADDING = np.full((_MAX_KERNEL_WIDTH - 1, len(PREFIX_LENGTHS)), NUM_BUCKETS, np.int32)
_CHUNK_WORDS = 2**15

_BATCH_SIZE = 32
_EPOCHS = 4
_MIN_STEPS = 200
_DENSE_LEARNING_RATE = 0.005
_DENSE_DECAY = 0.003
_EMBEDDING_LEARNING_RATE = 0.01
_EMBEDDING_DECAY = 0.002
_DECAY_INTERVAL = 20
# Prior log odds that a word indicates label 1, and how often such a word occurs with label 0.
_INDICATIVE_PRIOR_LOG_ODDS = -8.0
_LABEL_NOISE = 0.2

# ``embeddings``, ``filters`` (tap, filter, dimension), ``biases``, ``output`` and ``intercept``.
Weights = dict[str, np.ndarray]


def hash_word_buckets(texts: Sequence[str]) -> list[np.ndarray]:
    """Hash each text to an array of embedding indices with one row per word."""
    hashes, offsets = hash_words(texts, PREFIX_LENGTHS)
    buckets = (hashes.astype(np.int32) & (NUM_BUCKETS - 1)).T
    return [buckets[start:stop] for start, stop in pairwise(offsets)]


def predict(weights: Weights, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Predict the probability of label 1 for each text. Long texts are convolved in chunks."""
    input_ids, starts = _concat_with_padding(texts)
    pooled = np.zeros((len(texts), _NUM_FILTERS, POOL_TOP_K), np.float32)
    for chunk_start in range(0, len(input_ids), _CHUNK_WORDS):
        chunk_end = chunk_start + _CHUNK_WORDS
        activations = _convolve(
            weights, input_ids[chunk_start : chunk_end + _MAX_KERNEL_WIDTH]
        )[1][:, :_CHUNK_WORDS]
        first = starts.searchsorted(chunk_start, "right") - 1
        stop = starts.searchsorted(chunk_end)
        chunk_pooled = _k_max_pool(
            activations, np.maximum(starts[first:stop] - chunk_start, 0)
        )
        chunk_pooled[0] = _k_max_pool(
            np.hstack([chunk_pooled[0], pooled[first]]), np.zeros(1, int)
        )[0]
        pooled[first:stop] = chunk_pooled
    return _classify(weights, pooled)[1]


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0) -> Weights:
    """Train the classifier by minimising log loss on class-balanced mini-batches.

    Dense weights use Adam. Embeddings use SGD with weight decay, so a word's update scales with
    the number of texts it helps predict, which limits overfitting.
    """
    rng = np.random.default_rng(seed)
    weights = _initialise_weights(texts, labels, rng)
    if not len(texts):
        return weights
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moment, second_moment = {}, {}
    for step in range(1, max(_MIN_STEPS, _EPOCHS * len(texts) // _BATCH_SIZE) + 1):
        batch = rng.choice(
            len(texts), _BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        dense_grads, buckets, word_grads = compute_gradients(
            weights, [texts[i] for i in batch], labels[batch]
        )
        np.subtract.at(
            weights["embeddings"],
            buckets,
            _EMBEDDING_LEARNING_RATE * word_grads[..., None, :],
        )
        weights["embeddings"][NUM_BUCKETS] = 0
        if step % _DECAY_INTERVAL == 0:
            weights["embeddings"] *= (1 - _EMBEDDING_DECAY) ** _DECAY_INTERVAL
        for name in ("filters", "output"):
            dense_grads[name] += _DENSE_DECAY * weights[name]
        for name, gradient in dense_grads.items():
            first_moment[name] = 0.9 * first_moment.get(name, 0) + 0.1 * gradient
            second_moment[name] = (
                0.999 * second_moment.get(name, 0) + 0.001 * gradient**2
            )
            denom = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-4
            weights[name] -= (
                _DENSE_LEARNING_RATE * first_moment[name] / (1 - 0.9**step) / denom
            )
    return weights


def compute_gradients(
    weights: Weights, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Compute the gradients of the mean log loss.

    Returns the dense gradients, the embedding indices of the words in the windows selected by
    pooling, and the gradients of those word vectors.
    """
    input_ids, starts = _concat_with_padding(texts)
    vectors, activations = _convolve(weights, input_ids)
    pooled = _k_max_pool(activations, starts)
    hidden, probabilities = _classify(weights, pooled)

    logit_grads = (probabilities - labels) / len(texts)
    hidden_grads = logit_grads[:, None, None] * weights["output"] * (hidden > 0)
    pooled_grads = hidden_grads * (pooled > 0)
    pool_indices = [
        start
        + (activations[:, None, start:stop] == text_pooled[:, :, None]).argmax(axis=2)
        for text_pooled, (start, stop) in zip(
            pooled, pairwise([*starts, len(input_ids)])
        )
    ]
    windows = np.minimum(
        np.add.outer(np.arange(_MAX_KERNEL_WIDTH), pool_indices), len(input_ids) - 1
    )
    dense_grads = {
        "intercept": logit_grads.sum(keepdims=True),
        "output": np.tensordot(logit_grads, hidden, 1),
        "biases": hidden_grads.sum(axis=0),
        "filters": np.einsum("bfp,tbfpd->tfd", pooled_grads, vectors[windows])
        * _KERNEL_MASK,
    }
    return (
        dense_grads,
        input_ids[windows],
        np.einsum("bfp,tfd->tbfpd", pooled_grads, weights["filters"]),
    )


def _concat_with_padding(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with padding after each, and return the result and their start offsets."""
    sizes = np.array([len(text) + len(_PADDING) for text in texts])
    input_ids = np.concatenate([part for text in texts for part in (text, _PADDING)])
    return input_ids, sizes.cumsum() - sizes


def _convolve(weights: Weights, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word vectors and each filter's activation for the window starting at each word."""
    vectors = sum(
        weights["embeddings"].take(buckets, axis=0) for buckets in input_ids.T
    )
    activations = weights["filters"][0] @ vectors.T
    for tap in range(1, _MAX_KERNEL_WIDTH):
        activations[:, :-tap] += weights["filters"][tap] @ vectors[tap:].T
    activations[:, np.flatnonzero(input_ids[:, 0] == NUM_BUCKETS)] = 0
    return vectors, activations


def _k_max_pool(activations: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the top-k distinct activations, indexed by (text, filter, rank)."""
    sizes = np.diff(starts, append=activations.shape[1])
    pooled = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(pooled) < POOL_TOP_K:
        remaining = activations * (activations < pooled[-1].repeat(sizes, axis=1))
        pooled.append(np.maximum.reduceat(remaining, starts, axis=1))
    return np.array(pooled).T


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["biases"], 0)
    return hidden, _sigmoid(
        (hidden * weights["output"]).sum(axis=(1, 2)) + weights["intercept"]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _initialise_weights(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialise the weights, warm-starting the embeddings from per-label word counts.

    The first embedding dimension is the estimated probability that a word indicates label 1, and
    every filter starts with a large weight on it. Max pooling backpropagates to only a few windows,
    so random initialisation would need far more labels to find the indicative words.
    """
    counts = np.zeros((2, NUM_BUCKETS))
    for text, label in zip(texts, labels):
        np.add.at(counts[label], text[np.unique(text[:, 0], return_index=True)[1]], 1)
    positive_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    likelihood_ratios = [
        min(1, _LABEL_NOISE / (1 - positive_rate)),
        (1 - _LABEL_NOISE) / positive_rate,
    ]
    embeddings = np.zeros((NUM_BUCKETS + 1, EMBEDDING_DIM), np.float32)
    embeddings[:NUM_BUCKETS, 0] = _sigmoid(
        np.log(likelihood_ratios) @ counts + _INDICATIVE_PRIOR_LOG_ODDS
    )

    filters = rng.normal(
        0, 0.1, (_MAX_KERNEL_WIDTH, _NUM_FILTERS, EMBEDDING_DIM)
    ).astype(np.float32)
    filters[0, :, 0] += 1
    return {
        "embeddings": embeddings,
        "filters": filters * _KERNEL_MASK,
        "biases": np.zeros((_NUM_FILTERS, POOL_TOP_K)),
        "output": np.full((_NUM_FILTERS, POOL_TOP_K), 4 / _NUM_FILTERS / POOL_TOP_K),
        "intercept": np.array([-4.0]),
    }
