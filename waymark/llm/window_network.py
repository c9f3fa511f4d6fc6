"""A neural network that predicts a masked token's class from its left and right context.

Inputs are sequences of consecutive tokens, so overlapping windows share embedding lookups. A
sequence of n targets needs `WINDOW_RADIUS` extra input tokens at each end.
"""

import math

import numpy as np

WINDOW_RADIUS = 2
N_INPUTS = 8192
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
N_CLASSES = 128

_CONTEXT_OFFSETS = [
    offset for offset in range(2 * WINDOW_RADIUS + 1) if offset != WINDOW_RADIUS
]
_LAYER_SHAPES = (
    (N_INPUTS, EMBEDDING_DIM),
    (HIDDEN_DIM, len(_CONTEXT_OFFSETS) * EMBEDDING_DIM),
    (HIDDEN_DIM, 1),
    (N_CLASSES, HIDDEN_DIM),
    (N_CLASSES, 1),
)
_LAYER_END_OFFSETS = np.cumsum([math.prod(shape) for shape in _LAYER_SHAPES])


def init_parameters(log_class_priors: np.ndarray, seed: int) -> np.ndarray:
    """Return a flat parameter vector, initialized so the network matches the unigram model."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(_LAYER_END_OFFSETS[-1], np.float32)
    embeddings, hidden_weights, _, _, class_bias = _unpack_layers(parameters)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden_weights[:] = rng.normal(
        0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
    )
    class_bias[:, 0] = log_class_priors
    return parameters


def log_probabilities(
    parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each target's log-probability given its context, with its own input token masked."""
    _, _, logits = _forward(parameters, inputs)
    target_logits = logits[targets.ravel(), np.arange(targets.size)]
    return (target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))).reshape(
        targets.shape
    )


def loss_gradient(
    parameters: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the summed negative log-likelihood, weighted by `sample_weights`."""
    _, hidden_weights, _, class_weights, _ = _unpack_layers(parameters)
    context, hidden, logits = _forward(parameters, inputs)
    grad_logits = np.exp(logits, out=logits)
    grad_logits *= sample_weights.ravel() / grad_logits.sum(axis=0)
    grad_logits[targets.ravel(), np.arange(targets.size)] -= sample_weights.ravel()
    grad_hidden = class_weights.T @ grad_logits * (hidden > 0)
    grad_embedded = np.zeros((*inputs.shape, EMBEDDING_DIM), parameters.dtype)
    for offset, weight_block in zip(
        _CONTEXT_OFFSETS, np.split(hidden_weights, len(_CONTEXT_OFFSETS), axis=1)
    ):
        grad_context = (grad_hidden.T @ weight_block).reshape(
            *targets.shape, EMBEDDING_DIM
        )
        grad_embedded[:, offset : offset + targets.shape[1]] += grad_context
    flat_indices = inputs[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
    layer_grads = (
        np.bincount(
            flat_indices.ravel(),
            grad_embedded.ravel(),
            minlength=N_INPUTS * EMBEDDING_DIM,
        ),
        grad_hidden @ context,
        grad_hidden.sum(axis=1),
        grad_logits @ hidden.T,
        grad_logits.sum(axis=1),
    )
    return np.concatenate(
        [grad.ravel() for grad in layer_grads], dtype=parameters.dtype
    )


def _unpack_layers(parameters: np.ndarray) -> list[np.ndarray]:
    return list(
        map(np.reshape, np.split(parameters, _LAYER_END_OFFSETS[:-1]), _LAYER_SHAPES)
    )


def _forward(
    parameters: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context (one row per target), hidden activations and logits (one column each)."""
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = _unpack_layers(
        parameters
    )
    embedded = embeddings.take(inputs, axis=0)
    n_targets = inputs.shape[1] - 2 * WINDOW_RADIUS
    context = np.concatenate(
        [embedded[:, offset : offset + n_targets] for offset in _CONTEXT_OFFSETS],
        axis=2,
    ).reshape(-1, len(_CONTEXT_OFFSETS) * EMBEDDING_DIM)
    hidden = np.maximum(hidden_weights @ context.T + hidden_bias, 0)
    logits = class_weights @ hidden
    logits += class_bias
    logits -= logits.max(axis=0)
    return context, hidden, logits
