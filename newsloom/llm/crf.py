"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat
from math import fsum

import numpy as np

from newsloom.llm.descent import Weights, optimize_adam
from newsloom.llm.texts import offsets_to_run_ids, split_runs

NUM_EDGE_TYPES = 4
TRAINING_CHAIN_LENGTH = 64
STEPS, RATE, PENALTY = 150, 0.3, 1.0


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over concatenated chains and return the unary and pairwise marginals.

    ``emissions`` holds the score of label 1 relative to label 0. ``transitions[i, a, b]`` is the score of moving from
    label ``a`` to label ``b`` at position ``i``. The first position of a chain has no pairwise marginal.
    """
    unary_potentials = np.exp(np.stack([-emissions, emissions], axis=1) / 2)
    edge_potentials = np.exp(transitions) * unary_potentials[:, None, :]
    lengths = np.diff(offsets)
    positions_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    forward = unary_potentials
    backward = np.ones_like(unary_potentials)
    pairwise = np.zeros_like(edge_potentials)
    for positions in positions_by_step:
        forward[positions] = _normalize(
            np.einsum("na,nab->nb", forward[positions - 1], edge_potentials[positions])
        )
    for positions in reversed(positions_by_step):
        messages = edge_potentials[positions] * backward[positions, None, :]
        pairwise[positions] = _normalize(forward[positions - 1, :, None] * messages)
        backward[positions - 1] = _normalize(messages.sum(axis=2))
    return _normalize(forward * backward), pairwise


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: each feature's weight towards label 1, and the transition scores for each edge type."""

    weights: dict[str, float]
    transitions: list

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        feature_ids: np.ndarray,
        feature_offsets: np.ndarray,
        edge_types: np.ndarray,
        labels: np.ndarray,
        chain_offsets: np.ndarray,
    ) -> "ChainModel":
        """Maximize the L2-regularized likelihood of labelled chains. ``feature_ids`` index into ``feature_names``.

        Long chains are split into segments of `TRAINING_CHAIN_LENGTH` positions, which are processed as one batch.
        """
        weights = {
            "features": np.zeros(len(feature_names)),
            "transitions": np.zeros((NUM_EDGE_TYPES, 2, 2)),
        }
        positions = offsets_to_run_ids(feature_offsets)
        offsets = split_runs(chain_offsets, TRAINING_CHAIN_LENGTH)[0]
        observed_pairs = np.zeros((len(labels), 2, 2))
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        observed_pairs[non_initial, labels[non_initial - 1], labels[non_initial]] = 1
        edge_one_hot = np.eye(NUM_EDGE_TYPES)[:, edge_types]

        def compute_gradients() -> Weights:
            emissions = np.bincount(
                positions, weights["features"][feature_ids], len(labels)
            )
            unary, pairwise = compute_marginals(
                emissions, weights["transitions"][edge_types], offsets
            )
            loss_gradients = {
                "features": np.bincount(
                    feature_ids, (unary[:, 1] - labels)[positions], len(feature_names)
                ),
                "transitions": np.tensordot(edge_one_hot, pairwise - observed_pairs, 1),
            }
            return {
                name: loss_gradients[name] + PENALTY * weights[name] for name in weights
            }

        optimize_adam(weights, compute_gradients, STEPS, RATE)
        return cls(
            dict(zip(feature_names, weights["features"].tolist())),
            weights["transitions"].tolist(),
        )

    def decode(
        self, features: Iterable[Sequence[str]], edge_types: Iterable[int]
    ) -> list[bool]:
        """Return the Viterbi labels of one chain. Unknown features are ignored, and ties resolve to label 0."""
        scores, backpointers = None, []
        for feature_names, edge_type in zip(features, edge_types):
            emission = fsum(map(self.weights.get, feature_names, repeat(0.0)))
            if scores is None:
                scores = 0.0, emission
                continue
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[edge_type]
            to_zero = (scores[0] + trans_00, scores[1] + trans_10)
            to_one = (scores[0] + trans_01, scores[1] + trans_11)
            backpointers.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
            scores = max(to_zero), max(to_one) + emission
        labels = [] if scores is None else [scores[1] > scores[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]
