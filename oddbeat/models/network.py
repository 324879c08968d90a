"""Parameters of a small dense network and the per-task gradient computation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import Self

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Network:
    """Dense layers with a ReLU after each, except after the last if ``linear_output`` is set."""

    widths: Sequence[int]
    parameters: np.ndarray
    linear_output: bool = False

    @classmethod
    def of_layers(cls, layers: Sequence[Layer], linear_output: bool = False) -> Self:
        """Build a network from each layer's weight matrix (one row per output) and bias vector."""
        widths = (len(layers[0][0][0]), *(len(bias) for _, bias in layers))
        flat_params = np.concatenate(
            [np.ravel(part) for layer in layers for part in layer]
        )
        return cls(widths, flat_params.astype(float), linear_output)

    @classmethod
    def random(
        cls, widths: Sequence[int], seed: int, linear_output: bool = False
    ) -> Self:
        """Initialize each layer's weights and biases uniformly within ``+/- 1 / sqrt(n_in)``."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) / n_in**0.5
            for n_in, n_out in pairwise(widths)
        ]
        return cls(tuple(widths), np.concatenate(layers), linear_output)

    def layers(self) -> list[Layer]:
        """Return each layer's weight matrix and bias vector."""
        sizes = [
            size
            for n_in, n_out in pairwise(self.widths)
            for size in (n_in * n_out, n_out)
        ]
        parts = np.split(self.parameters, np.cumsum(sizes)[:-1])
        return [
            (weights.reshape(len(bias), -1), bias)
            for weights, bias in zip(parts[::2], parts[1::2])
        ]

    def places(self) -> Iterator[tuple[int, int, int]]:
        """Yield each parameter's (layer, output, input) index in order. Biases use input -1."""
        for layer_idx, (n_in, n_out) in enumerate(pairwise(self.widths)):
            yield from product([layer_idx], range(n_out), range(n_in))
            yield from product([layer_idx], range(n_out), [-1])

    def rectified(self) -> list[bool]:
        """Return whether each layer has a ReLU activation."""
        return [True] * (len(self.widths) - 2) + [not self.linear_output]


def loss_and_gradient(
    layers: Sequence[Layer], relu_flags: Sequence[bool], block: np.ndarray
) -> np.ndarray:
    """Return ``[example count, total loss, *gradient]`` for a block with one example per column."""
    activations = [block]
    for (weights, bias), has_relu in zip(layers, relu_flags):
        output = weights @ activations[-1]
        output += bias[:, None]
        activations.append(np.maximum(output, 0, out=output) if has_relu else output)
    error = activations[-1] - block
    loss = np.vdot(error, error) / len(block)
    gradient = []
    for layer_idx in reversed(range(len(layers))):
        if relu_flags[layer_idx]:
            error *= activations[layer_idx + 1] > 0
        gradient[:0] = [np.ravel(error @ activations[layer_idx].T), error.sum(axis=1)]
        if layer_idx:
            error = layers[layer_idx][0].T @ error
    return np.concatenate(
        [[block.shape[1], loss], np.concatenate(gradient) * 2 / len(block)]
    )
