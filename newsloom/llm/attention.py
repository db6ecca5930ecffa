"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only bags have labels. Each passage is encoded, a gated attention
layer assigns it a weight, and the weighted sum of the encodings is classified.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from newsloom.llm.descent import Weights, optimize_adam
from newsloom.llm.texts import lengths_to_offsets, offsets_to_run_ids

HIDDEN, GATES, WORD_DIMENSIONS = 24, 12, 4
STEPS, BAGS_PER_STEP, RATE = 800, 48, 0.02
REGULARIZATION = 1.0


class Bags(NamedTuple):
    """A flattened batch of bags: passage ``features``, word ids, words per passage and passages per bag."""

    features: np.ndarray
    words: np.ndarray
    passage_sizes: np.ndarray
    bag_sizes: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Bags"]) -> "Bags":
        return cls(*map(np.concatenate, zip(*batches)))


class Activations(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class GatedAttention:
    weights: Weights

    @classmethod
    def untrained(cls, features: int, vocabulary: int) -> "GatedAttention":
        """Initialize a model that scores every bag 0.5."""
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (features + WORD_DIMENSIONS, HIDDEN),
            "signal": (HIDDEN, GATES),
            "gate": (HIDDEN, GATES),
        }
        random_weights = {
            name: rng.normal(0, 0.2, shape)
            for name, shape in {**shapes, "focus": GATES}.items()
        }
        shapes = {
            "words": (WORD_DIMENSIONS, vocabulary),
            "encoder_bias": HIDDEN,
            "head": HIDDEN,
            "head_bias": 1,
        }
        return cls(
            random_weights | {name: np.zeros(shape) for name, shape in shapes.items()}
        )

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass, returning bag scores, passage attention weights and intermediate activations."""
        weights = self.weights
        bag_offsets = lengths_to_offsets(bags.bag_sizes)
        passage_ids = offsets_to_run_ids(lengths_to_offsets(bags.passage_sizes))
        bag_starts = bag_offsets[:-1]
        bag_ids = offsets_to_run_ids(bag_offsets)
        embedding_sums = [
            np.bincount(passage_ids, dimension.take(bags.words), len(bag_ids))
            for dimension in weights["words"]
        ]
        inputs = np.column_stack(
            [
                bags.features,
                *(
                    total / np.maximum(bags.passage_sizes, 1)
                    for total in embedding_sums
                ),
            ]
        )
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoded @ weights["signal"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (signal * gate) @ weights["focus"]
        attention = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ weights["head"] + weights["head_bias"])
        return Activations(inputs, encoded, signal, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean logistic loss by backpropagation."""
        weights = self.weights
        bag_ids = offsets_to_run_ids(lengths_to_offsets(bags.bag_sizes))
        inputs, encoded, signal, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["head"])[bag_ids]
        d_energy = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
        d_gated = np.outer(d_energy, weights["focus"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_signal @ weights["signal"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        d_word = (
            weights["encoder"][-WORD_DIMENSIONS:]
            @ d_preactivation.T
            / np.maximum(bags.passage_sizes, 1)
        )
        vocab_size = weights["words"].shape[1]
        return {
            "head": d_logit @ pooled,
            "head_bias": d_logit.sum(keepdims=True),
            "focus": d_energy @ (signal * gate),
            "signal": encoded.T @ d_signal,
            "gate": encoded.T @ d_gate,
            "encoder": inputs.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "words": np.array(
                [
                    np.bincount(bags.words, row.repeat(bags.passage_sizes), vocab_size)
                    for row in d_word
                ]
            ),
        }

    def fit(self, examples: Sequence[Bags], labels: np.ndarray) -> None:
        """Train on single-bag examples with 0/1 labels. The L2 penalty scales inversely with the example count."""
        rng = np.random.default_rng(1)

        def compute_regularized_gradients() -> Weights:
            batch_indices = rng.integers(len(examples), size=BAGS_PER_STEP)
            gradients = self.gradients(
                Bags.joined([examples[i] for i in batch_indices]), labels[batch_indices]
            )
            return {
                name: gradients[name] + REGULARIZATION / len(examples) * values
                for name, values in self.weights.items()
            }

        if examples:
            optimize_adam(self.weights, compute_regularized_gradients, STEPS, RATE)
