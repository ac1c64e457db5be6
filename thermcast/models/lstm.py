"""A stacked LSTM per zone (Hochreiter and Schmidhuber 1997), trained by Adam (Kingma and Ba 2015).

Unlike the other models, it uses a lookback window of preceding days, so it can distinguish a cold
spell from a single cold day. Activations are laid out as (step, unit, window), which makes each
gate a contiguous block and each step one matrix product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import flatten

from thermcast.models.series import FitResult, SeriesModel
from thermcast.operators.sequences import with_windows
from thermcast.settings import SEED, WINDOW_ROWS


class _LstmLayer:
    """One LSTM layer, batched over all windows. It caches activations for the backward pass.

    ``weights`` maps ``[input, previous output, 1]`` to the input, forget and output gates and
    the candidate, in that order.
    """

    def __init__(self, weights: np.ndarray, num_steps: int, windows: int):
        self.weights = weights
        self.units = len(weights) // 4
        self.seen = np.zeros((num_steps + 1, weights.shape[1], windows), weights.dtype)
        self.seen[:, -1] = 1
        self.gates = np.empty((num_steps, 4, self.units, windows), weights.dtype)
        self.cells = np.zeros((num_steps + 1, self.units, windows), weights.dtype)
        self.squashed = np.empty((num_steps, self.units, windows), weights.dtype)

    def forward(self, inputs: np.ndarray, mask: np.ndarray | int = 1) -> np.ndarray:
        np.multiply(inputs, mask, out=self.seen[:-1, : inputs.shape[1]])
        outputs = self.seen[1:, -1 - self.units : -1]
        # sigmoid(a) = (tanh(a / 2) + 1) / 2, so one tanh call computes the gates and the candidate.
        scaled_weights = self.weights.copy()
        scaled_weights[: 3 * self.units] /= 2
        for step, gates in enumerate(self.gates):
            np.matmul(
                scaled_weights, self.seen[step], out=gates.reshape(4 * self.units, -1)
            )
            np.tanh(gates, out=gates)
            gates[:3] *= 0.5
            gates[:3] += 0.5
            input_gate, forget_gate, output_gate, candidate = gates
            cell = self.cells[step + 1]
            cell_tanh = self.squashed[step]
            np.multiply(forget_gate, self.cells[step], out=cell)
            cell += np.multiply(input_gate, candidate, out=cell_tanh)
            np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=outputs[step])
        return outputs

    def backward(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and input gradients, given the output gradients of the final steps.

        Runs in place to keep each step in the CPU cache, so it overwrites the forward-pass state.
        """
        d_weights = np.zeros_like(self.weights)
        d_gates = np.empty_like(self.gates[0])
        d_gates_flat = d_gates.reshape(4 * self.units, -1)
        d_inputs = self.seen[:-1, : -1 - self.units]
        d_concat = np.zeros_like(self.seen[0, :-1])
        d_cell = np.zeros_like(self.cells[0])
        d_hidden = d_concat[-self.units :]
        scratch = np.empty_like(d_cell)
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = d_gates
        first_output_step = len(self.gates) - len(d_outputs)
        for step in reversed(range(len(self.gates))):
            gates = self.gates[step]
            cell_tanh = self.squashed[step]
            input_gate, forget_gate, output_gate, candidate = gates
            if step >= first_output_step:
                d_hidden += d_outputs[step - first_output_step]
            for gate, d_gate in zip(gates[:3], d_gates):
                np.multiply(np.subtract(1, gate, out=d_gate), gate, out=d_gate)
            d_output_gate *= np.multiply(d_hidden, cell_tanh, out=scratch)
            d_hidden *= output_gate
            d_hidden *= _tanh_derivative(cell_tanh, out=scratch)
            d_cell += d_hidden
            d_input_gate *= np.multiply(d_cell, candidate, out=scratch)
            d_forget_gate *= np.multiply(d_cell, self.cells[step], out=scratch)
            np.multiply(d_cell, input_gate, out=d_candidate)
            d_candidate *= _tanh_derivative(candidate, out=scratch)
            d_cell *= forget_gate
            d_weights += d_gates_flat @ self.seen[step].T
            np.matmul(self.weights[:, :-1].T, d_gates_flat, out=d_concat)
            d_inputs[step] = d_concat[: -self.units]
        return d_weights, d_inputs


def _tanh_derivative(tanh_output: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.subtract(1, np.square(tanh_output, out=out), out=out)


class LstmNetwork:
    """LSTM layers and a linear output, over fixed ``windows`` of shape (window, step, feature)."""

    def __init__(self, weights: Sequence[np.ndarray], windows: np.ndarray):
        *layer_weights, self.head = weights
        self.inputs = windows.transpose(1, 2, 0).astype(self.head.dtype, "C")
        self.layers = [
            _LstmLayer(matrix, windows.shape[1], len(windows))
            for matrix in layer_weights
        ]

    def predict(self, masks: Sequence[np.ndarray] = ()) -> np.ndarray:
        """Run the forward pass. ``masks`` apply dropout between layers; omit them for inference."""
        activations = self.inputs
        for depth, layer in enumerate(self.layers):
            activations = layer.forward(
                activations, masks[depth - 1] if depth and masks else 1
            )
        self.top = activations
        return self.head[:-1] @ activations[-1] + self.head[-1]

    def loss_and_gradients(
        self, targets: np.ndarray, masks: Sequence[np.ndarray] = ()
    ) -> tuple[float, list[np.ndarray]]:
        error = self.predict(masks) - targets
        d_prediction = 2 * error / len(error)
        gradients = [np.append(self.top[-1] @ d_prediction, d_prediction.sum())]
        d_activations = np.outer(self.head[:-1], d_prediction)[None]
        for depth in reversed(range(len(self.layers))):
            d_weights, d_activations = self.layers[depth].backward(d_activations)
            gradients.insert(0, d_weights)
            if depth and masks:
                d_activations *= masks[depth - 1]
        return float(np.mean(error * error)), gradients


@dataclass(frozen=True)
class SequenceModel(SeriesModel):
    """Predicts a day from the preceding ``context_rows`` days, without that day's own features.

    Training is full-batch and stops early after ``patience`` epochs without a ``min_gain`` loss drop.
    """

    name: str = "lstm"
    context_rows: int = WINDOW_ROWS
    units: int = 64
    layers: int = 2
    dropout: float = 0.2
    learning_rate: float = 0.001
    epochs: int = 150
    patience: int = 20
    min_gain: float = 1e-5
    seed: int = SEED

    tasks_per_core = 8

    def samples(self, df, feature_set, on):
        sequence_key = [*on, "as_of"] if "as_of" in df.columns else on
        windows = with_windows(df, sequence_key, feature_set.inputs, self.context_rows)
        return windows.withColumn("inputs", flatten("inputs").cast("array<double>"))

    def learn(self, problems):
        return (model._train(x, y) for model, x, y in problems)

    def apply(self, arrays, x):
        mean, scale = arrays["mean"], arrays["scale"]
        windows = (x.reshape(len(x), self.context_rows, -1) - mean[:-1]) / scale[:-1]
        weights = [
            arrays[f"weights_{depth}"] for depth in range(int(arrays["layers"]) + 1)
        ]
        return (
            LstmNetwork(weights, windows).predict().astype(np.float64) * scale[-1]
            + mean[-1]
        )

    def initial_weights(
        self, num_features: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        input_sizes = [num_features] + [self.units] * (self.layers - 1)
        shapes = [(4 * self.units, size + self.units + 1) for size in input_sizes] + [
            self.units + 1
        ]
        bound = self.units**-0.5
        return [
            rng.uniform(-bound, bound, shape).astype(np.float32) for shape in shapes
        ]

    def _train(self, x: np.ndarray, y: np.ndarray) -> FitResult:
        data = np.column_stack([x, y])
        mean = data.mean(axis=0)
        scale = np.where(np.ptp(data, axis=0) > 0, data.std(axis=0), 1.0)
        data = ((data - mean) / scale).astype(np.float32)
        windows = sliding_window_view(
            data[:-1, :-1], self.context_rows, axis=0
        ).swapaxes(1, 2)
        targets = data[self.context_rows :, -1]

        rng = np.random.default_rng(self.seed)
        weights = self.initial_weights(x.shape[1], rng)
        network = LstmNetwork(weights, windows)
        moments = [(np.zeros_like(matrix), np.zeros_like(matrix)) for matrix in weights]
        mask_shape = (self.layers - 1, self.context_rows, self.units, len(windows))
        losses, best_loss, best_epoch = [], np.inf, 0
        for epoch in range(1, self.epochs + 1):
            keep_mask = rng.random(mask_shape, np.float32) >= self.dropout
            masks = list(keep_mask / np.float32(1 - self.dropout))
            loss, gradients = network.loss_and_gradients(targets, masks)
            for matrix, gradient, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
                step = (
                    exp_avg
                    / (1 - 0.9**epoch)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**epoch)) + 1e-8)
                )
                matrix -= self.learning_rate * step
            losses.append(loss)
            if loss < best_loss - self.min_gain:
                best_loss, best_epoch = loss, epoch
            if epoch - best_epoch >= self.patience:
                break

        arrays = {f"weights_{depth}": matrix for depth, matrix in enumerate(weights)}
        arrays.update(mean=mean, scale=scale, layers=self.layers)
        return FitResult(arrays, np.zeros(x.shape[1]), np.array(losses))
