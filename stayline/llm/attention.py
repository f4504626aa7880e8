"""A gated-attention network for multiple instance learning, trained on bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018):
``h = tanh(x E + e)`` encodes an instance, ``a = softmax(w . (tanh(h V) * sigmoid(h U)))`` weights
the instances in a bag, and the bag's probability is ``sigmoid(c . sum(a h) + b)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stayline.llm import arrays

_HIDDEN_DIM = 24
_ATTENTION_DIM = 12
_STEPS = 500
_BAGS_PER_BATCH = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 2e-4


class _ForwardPass(NamedTuple):
    centred: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """The network's weights (a few thousand parameters) and the feature means used to centre its inputs."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
    ) -> GatedAttention:
        """Minimise bag-level cross-entropy with Adam. With no training bags, the model always predicts 1."""
        rng = np.random.default_rng(seed)
        n_features = instances.shape[1]
        shapes = {
            "encoder": (n_features, _HIDDEN_DIM),
            "content": (_HIDDEN_DIM, _ATTENTION_DIM),
            "gate": (_HIDDEN_DIM, _ATTENTION_DIM),
            "attention": (_ATTENTION_DIM,),
            "output": (_HIDDEN_DIM,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"encoder_bias": np.zeros(_HIDDEN_DIM), "output_bias": np.zeros(1)}
        if not len(labels):
            return cls(
                np.zeros(n_features), weights | {"output_bias": np.full(1, np.inf)}
            )

        model = cls(instances.mean(axis=0, dtype=np.float64), weights)
        bag_sizes = np.diff(offsets)
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, _STEPS + 1):
            bag_idx = rng.choice(
                len(labels), min(len(labels), _BAGS_PER_BATCH), replace=False
            )
            batch = instances[
                arrays.concat_ranges(offsets[bag_idx], bag_sizes[bag_idx])
            ]
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / _STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                batch, arrays.lengths_to_offsets(bag_sizes[bag_idx]), labels[bag_idx]
            ).items():
                if name in shapes:
                    gradient += _WEIGHT_DECAY * weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability and each instance's attention weight. Bags must be non-empty."""
        forward = self._forward(instances, offsets)
        return forward.probability, forward.attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        weights = self.weights
        bag_idx = arrays.offsets_to_row_indices(offsets)
        centred, hidden, content, gate, attention, pooled, probability = self._forward(
            instances, offsets
        )
        grad_logit = (probability - labels) / len(labels)
        grad_scores = (
            attention
            * grad_logit[bag_idx]
            * ((hidden - pooled[bag_idx]) @ weights["output"])
        )
        grad_product = np.outer(grad_scores, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = np.outer(attention * grad_logit[bag_idx], weights["output"])
        grad_hidden += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoding = grad_hidden * (1 - hidden**2)
        return {
            "encoder": centred.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": hidden.T @ grad_content,
            "gate": hidden.T @ grad_gate,
            "attention": grad_scores @ (content * gate),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        weights = self.weights
        bag_idx = arrays.offsets_to_row_indices(offsets)
        bag_starts = offsets[:-1]
        centred = instances - self.centre
        hidden = np.tanh(centred @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        scores = (content * gate) @ weights["attention"]
        attention = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_idx])
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(
            centred, hidden, content, gate, attention, pooled, probability
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
