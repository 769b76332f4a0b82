"""Forward and backward passes of a bidirectional GRU with attention pooling.

The GRU cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays are laid out
as (step, direction, feature, window), so each time step is vectorised across a batch of windows.
"""

import numpy as np

from wayleave.llm.classifiers import sigmoid

Weights = dict[str, np.ndarray]

# Hidden states lie in [-1, 1]; this gain lets attention and logits sharpen within a few updates.
_GAIN = np.float32(4)


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialise random weights. Rows of `input`, `state` and `gate_bias` are ordered reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_size, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over `inputs` (step, feature, window). `mask` (step, window) is false at padding positions."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        num_steps, _, num_windows = inputs.shape
        hidden_size = weights["state"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), np.float32
        )
        self._gates = []
        update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            np.float32
        )
        for step in range(num_steps):
            state = self._states[step]
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * update_mask[step]
            candidate_proj = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            self._gates.append((reset, update, candidate_proj, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(
            mask, _GAIN * weights["attention"] @ self._outputs, np.float32(-1e9)
        )
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._outputs)
        self.logits = _GAIN * weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        grad_pooled = np.outer(_GAIN * weights["output"], grad_logits)
        grad_scores = self._attention * np.einsum(
            "fw,sfw->sw", grad_pooled, self._outputs - self._pooled
        )
        grad_outputs = (
            self._attention[:, None] * grad_pooled
            + grad_scores[:, None] * _GAIN * weights["attention"][:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty(
            (*self._inputs.shape[:2], 3 * hidden_size, len(grad_logits)), np.float32
        )
        grad_state_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(grad_states[0])
        for step, (reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - self._states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_state_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_state = (
                grad_state * (1 - update) + weights["state"].mT @ grad_state_proj[step]
            )
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "state": (grad_state_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[:, :, None],
            "attention": _GAIN * np.einsum("sw,sfw->f", grad_scores, self._outputs),
            "output": _GAIN * self._pooled @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            gradient_rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (1 - 0.9**self._steps)
                / gradient_rms
            )
