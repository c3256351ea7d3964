"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not instances. The network encodes each instance, learns an attention weight
for it, and classifies the weighted mean of the encodings. Bag b consists of the feature matrix
rows ``bounds[b]:bounds[b + 1]`` and must not be empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_bounds, get_parent_indices, concat_ranges

_MOMENT_DECAYS = 0.9, 0.999


class Layers(NamedTuple):
    """One weight matrix per layer, with the bias in the last row."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray


@dataclass(frozen=True)
class Activations:
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_layers(num_features: int, hidden: int, rng: np.random.Generator) -> Layers:
    """Initialize layers randomly, with a zeroed classifier so an untrained network scores 0.5."""
    shapes = (num_features, hidden), (hidden, hidden), (hidden, hidden), (hidden, 1)
    weights = (
        rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out)) for fan_in, fan_out in shapes
    )
    return Layers(*weights, classifier=np.zeros((hidden + 1, 1)))


def forward(layers: Layers, features: np.ndarray, bounds: np.ndarray) -> Activations:
    starts = bounds[:-1]
    bag_ids = get_parent_indices(np.diff(bounds))
    encodings = np.tanh(_affine(features, layers.encoder))
    content = np.tanh(_affine(encodings, layers.content))
    gate = _sigmoid(_affine(encodings, layers.gate))
    logits = _affine(content * gate, layers.attention)
    weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention = weights / np.add.reduceat(weights, starts)[bag_ids]
    pooled = np.add.reduceat(attention * encodings, starts)
    scores = _sigmoid(_affine(pooled, layers.classifier))[:, 0]
    return Activations(encodings, content, gate, attention, pooled, scores)


def compute_gradients(
    layers: Layers, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Layers:
    """Compute each layer's gradient of the mean cross-entropy loss over the bags."""
    acts = forward(layers, features, bounds)
    bag_ids = get_parent_indices(np.diff(bounds))
    grad_score = (acts.scores - labels)[:, None] / len(labels)
    grad_pooled = (grad_score @ layers.classifier[:-1].T)[bag_ids]
    centered_grad = (grad_pooled * (acts.encodings - acts.pooled[bag_ids])).sum(
        axis=1, keepdims=True
    )
    grad_logit = acts.attention * centered_grad
    grad_gated = grad_logit @ layers.attention[:-1].T
    grad_content = grad_gated * acts.gate * (1 - acts.content**2)
    grad_gate = grad_gated * acts.content * acts.gate * (1 - acts.gate)
    grad_encoding = (1 - acts.encodings**2) * (
        acts.attention * grad_pooled
        + grad_content @ layers.content[:-1].T
        + grad_gate @ layers.gate[:-1].T
    )
    return Layers(
        encoder=_affine_gradient(features, grad_encoding),
        content=_affine_gradient(acts.encodings, grad_content),
        gate=_affine_gradient(acts.encodings, grad_gate),
        attention=_affine_gradient(acts.content * acts.gate, grad_logit),
        classifier=_affine_gradient(acts.pooled, grad_score),
    )


def train(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    *,
    hidden: int = 16,
    steps: int = 1000,
    batch_bags: int = 64,
    learning_rate: float = 0.01,
    penalty: float = 0.001,
    seed: int = 0,
) -> Layers:
    """Train all layers jointly with Adam, an L2 ``penalty`` and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    layers = init_layers(features.shape[1], hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in _MOMENT_DECAYS
    )
    bag_sizes = np.diff(bounds)
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=batch_bags)
        batch = features[concat_ranges(bounds[bag_ids], bag_sizes[bag_ids])].astype(
            float
        )
        grads = compute_gradients(
            layers, batch, lengths_to_bounds(bag_sizes[bag_ids]), labels[bag_ids]
        )
        bias_correction1, bias_correction2 = (
            1 - decay**step for decay in _MOMENT_DECAYS
        )
        step_lr = learning_rate * (1 - step / (steps + 1))
        for layer, grad, m, v in zip(layers, grads, first_moments, second_moments):
            grad += penalty * layer
            m += (1 - _MOMENT_DECAYS[0]) * (grad - m)
            v += (1 - _MOMENT_DECAYS[1]) * (grad**2 - v)
            layer -= (
                step_lr * m / bias_correction1 / (np.sqrt(v / bias_correction2) + 1e-8)
            )
    return layers


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _affine_gradient(inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
