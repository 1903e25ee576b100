"""Forward and backward passes for a bidirectional GRU with attention pooling.

A batch of windows has shape (step, feature, window), so each time step takes a few multiplications of small matrices
with long contiguous rows. Both directions are computed together along an extra axis of length two.
"""

from __future__ import annotations

import numpy as np

from feedwright.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Each direction's matrix rows are ordered: update gate, reset gate, candidate state."""
    specs = {
        "input": ((2, 3 * hidden_size, input_size), input_size**-0.5),
        "recurrent": ((2, 3 * hidden_size, hidden_size), 0.5 * hidden_size**-0.5),
        "bias": ((2, 3 * hidden_size, 1), 0.0),
        "attention": ((2 * hidden_size,), 0.1),
        "output": ((2 * hidden_size,), 0.1),
        "offset": ((1,), 0.0),
    }
    return {
        name: rng.normal(0, std, shape).astype(np.float32)
        for name, (shape, std) in specs.items()
    }


class ForwardPass:
    """Compute ``logits`` for a batch of windows. ``mask`` marks non-padding steps; each window needs at least one."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        *,
        for_training: bool = False,
    ) -> None:
        self.weights = weights
        self.inputs = _stack_bidirectional(inputs, inputs)
        self.filled = _stack_bidirectional(mask, mask)[:, :, None].astype(inputs.dtype)
        self.gates: list[tuple[np.ndarray, ...]] = []

        seq_len, _, batch_size = inputs.shape
        dim = weights["recurrent"].shape[-1]
        self.states = np.zeros((seq_len + 1, 2, dim, batch_size), inputs.dtype)
        for step in range(seq_len):
            state = self.states[step]
            x_proj = weights["input"] @ self.inputs[step] + weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * dim] + h_proj[:, : 2 * dim])
            update = gates[:, :dim] * self.filled[step]
            reset = gates[:, dim:]
            candidate_proj = h_proj[:, 2 * dim :]
            candidate = np.tanh(x_proj[:, 2 * dim :] + reset * candidate_proj)
            self.states[step + 1] = state + update * (candidate - state)
            if for_training:
                self.gates.append((update, reset, candidate_proj, candidate))

        self.context = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self.context, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("sw,sfw->fw", self.attention, self.context)
        self.logits = weights["output"] @ self.pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self.weights
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_attention = np.einsum("fw,sfw->sw", grad_pooled, self.context)
        grad_scores = self.attention * (
            grad_attention - (self.attention * grad_attention).sum(axis=0)
        )
        grad_context = (
            self.attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"][:, None]
        )
        grad_states = _stack_bidirectional(*np.split(grad_context, 2, axis=1))

        grad_x_proj, grad_h_proj, grad_carry = [], [], 0
        for step in reversed(range(len(self.gates))):
            update, reset, candidate_proj, candidate = self.gates[step]
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - self.states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_x_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_h_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_carry = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_h_proj[-1]
            )

        grad_x_proj = np.stack(grad_x_proj[::-1])
        grad_h_proj = np.stack(grad_h_proj[::-1])
        grad_weights = {
            "input": (grad_x_proj @ self.inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,sfw->f", grad_scores, self.context),
            "output": self.pooled @ grad_logits,
            "offset": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_x_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
