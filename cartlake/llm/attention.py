"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Each passage x is encoded as h = tanh(x E + e). Its attention weight is the per-text softmax of
dot(w, tanh(h V) * sigmoid(h U)). A text's score is a logistic function of the attention-weighted
sum of its passage encodings. Labels are text-level only; the model learns which passages matter.
"""

from typing import NamedTuple

import numpy as np

from cartlake.llm.passages import NUM_FEATURES, Passages
from cartlake.llm.words import run_start_offsets

_HIDDEN, _GATES = 32, 16
_STEPS, _TEXTS_PER_STEP = 1200, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1.0


class Network(NamedTuple):
    """Model parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` are per text; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(network: Network, passages: Passages) -> Activations:
    """Run the forward pass, scoring each text from its passages."""
    offsets = run_start_offsets(passages.per_text)
    passage_counts = passages.per_text
    encoded = np.tanh(passages.features @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    logits = (content * gate) @ network.attention
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets), passage_counts)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, offsets), passage_counts
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = _sigmoid(pooled @ network.classifier + network.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def gradient(network: Network, passages: Passages, labels: np.ndarray) -> Network:
    """Compute the gradient of the cross-entropy loss, averaged over texts."""
    encoded, content, gate, attention, pooled, scores = forward(network, passages)
    errors = (scores - labels) / len(labels)
    d_pooled = np.repeat(errors, passages.per_text)[:, None] * network.classifier
    deviations = encoded - np.repeat(pooled, passages.per_text, axis=0)
    d_logits = attention * (d_pooled * deviations).sum(axis=1)
    d_gated = d_logits[:, None] * network.attention
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = attention[:, None] * d_pooled + d_content @ network.content.T
    d_encoded = (d_encoded + d_gate @ network.gate.T) * (1 - encoded**2)
    return Network(
        encoder=passages.features.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=(content * gate).T @ d_logits,
        classifier=pooled.T @ errors,
        classifier_bias=errors.sum(keepdims=True),
    )


def initial_network(seed: int = 0) -> Network:
    """Return an untrained network that scores every text 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Network(
        encoder=init_weights(NUM_FEATURES, _HIDDEN),
        encoder_bias=np.zeros(_HIDDEN),
        content=init_weights(_HIDDEN, _GATES),
        gate=init_weights(_HIDDEN, _GATES),
        attention=init_weights(_GATES),
        classifier=np.zeros(_HIDDEN),
        classifier_bias=np.zeros(1),
    )


def train(passages: Passages, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network with Adam. L2 regularization scales inversely with the number of labels."""
    rng = np.random.default_rng(seed)
    network = initial_network(seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        grads = gradient(
            network, passages.of_texts(batch_indices), labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad + _WEIGHT_DECAY / len(labels) * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
