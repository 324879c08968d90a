"""Distributed full-batch training of a :class:`Network`.

Each epoch is one Spark job: tasks sum the gradients of their examples and return only those sums (a
few hundred values) to the driver. The update matches single-node training, with no approximation.
"""

import gc
import json
import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from oddbeat.models.network import Layer, Network, loss_and_gradient

Block = tuple[np.ndarray, np.ndarray]

# Default Adam decay rates and epsilon, from Kingma and Ba (ICLR 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
# Above this partition count, partial sums are combined on executors before reaching the driver.
_DIRECT_SUMS = 256
# Examples per block, sized so that a block's layer activations fit in the per-core CPU cache.
_BLOCK_ROWS = 2500


@dataclass(frozen=True, eq=False)
class TrainingState:
    """The state needed to resume training. ``losses`` holds each epoch's pre-update loss."""

    network: Network
    learning_rate: float = 0.001
    mean_gradient: np.ndarray | float = 0.0
    mean_square: np.ndarray | float = 0.0
    losses: tuple[float, ...] = ()

    def run(self, blocks: RDD, until_epoch: int) -> Self:
        """Train on :func:`example_blocks` output up to ``until_epoch``. No-op on empty input."""
        state = self
        depth = 1 if blocks.getNumPartitions() <= _DIRECT_SUMS else 2
        while len(state.losses) < until_epoch:
            seq_op = partial(
                _accumulate_gradient, state.network.layers(), state.network.rectified()
            )
            sums = blocks.treeAggregate(np.zeros(1), seq_op, operator.add, depth)
            if sums[0] == 0:
                break
            state = state._after_step(sums[1] / sums[0], sums[2:] / sums[0])
        return state

    def _after_step(self, loss: float, gradient: np.ndarray) -> Self:
        epoch = len(self.losses) + 1
        first_moment = _BETA_1 * self.mean_gradient + (1 - _BETA_1) * gradient
        second_moment = _BETA_2 * self.mean_square + (1 - _BETA_2) * gradient**2
        scale = np.sqrt(second_moment / (1 - _BETA_2**epoch)) + _EPSILON
        direction = first_moment / (1 - _BETA_1**epoch) / scale
        updated_params = self.network.parameters - self.learning_rate * direction
        return replace(
            self,
            network=replace(self.network, parameters=updated_params),
            mean_gradient=first_moment,
            mean_square=second_moment,
            losses=(*self.losses, float(loss)),
        )

    def settings(self) -> dict[str, object]:
        """Return the hyperparameters to log with a run."""
        return {
            "epochs": len(self.losses),
            "learning_rate": self.learning_rate,
            "optimizer": "Adam",
            "widths": list(self.network.widths),
            "parameter_count": len(self.network.parameters),
        }

    def loss_curve(self, interval: int = 10) -> list[tuple[int, int, float]]:
        """Return ``(step, epoch_no, loss)`` every ``interval`` epochs.

        Steps are zero-based and epochs are one-based.
        """
        epochs = range(interval, len(self.losses) + 1, interval)
        return [
            (step, epoch, self.losses[epoch - 1]) for step, epoch in enumerate(epochs)
        ]

    def to_json(self) -> str:
        """Serialize the state to JSON without loss of precision."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a state produced by :meth:`to_json`."""
        payload = json.loads(text)
        network = payload["network"] | {
            "parameters": np.array(payload["network"]["parameters"])
        }
        return cls(
            Network(**network),
            payload["learning_rate"],
            np.array(payload["mean_gradient"]),
            np.array(payload["mean_square"]),
            tuple(payload["losses"]),
        )


@contextmanager
def example_blocks(rows: DataFrame, inputs: Sequence[str]) -> Iterator[RDD]:
    """Evaluate the SQL expressions ``inputs`` and cache them as NumPy blocks within the context.

    Uses an RDD because a cached DataFrame would be replanned and converted in every epoch, which
    takes three times as long. Blocks lost to an executor failure are recomputed from lineage.
    """
    inputs_df = rows.selectExpr(
        *(f"double({expr}) AS x{i}" for i, expr in enumerate(inputs))
    )
    # An epoch waits for its slowest task, so round the partition count up to full task waves.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        max(1, math.ceil(inputs_df.rdd.getNumPartitions() / num_cores)) * num_cores
    )
    packed = inputs_df.mapInArrow(
        _pack_blocks, "run BINARY, starts BINARY"
    ).repartition(num_tasks)
    blocks = packed.rdd.mapPartitions(_unpack_blocks)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each block as a flat array of values plus the start offset of each example.

    When an example is the previous window shifted by one, only its last value is stored, so
    sliding windows take a seventh of the space.
    """
    for batch in batches:
        for start_row in range(0, batch.num_rows, _BLOCK_ROWS):
            examples = np.column_stack(batch.slice(start_row, _BLOCK_ROWS).columns)
            is_new = np.ones(examples.shape, bool)
            is_new[1:, :-1] = (examples[1:, :-1] != examples[:-1, 1:]).any(
                axis=1, keepdims=True
            )
            offsets = np.cumsum(is_new.sum(axis=1), dtype=np.int32) - examples.shape[1]
            values = examples[is_new]
            yield pa.record_batch(
                {"run": [values.tobytes()], "starts": [offsets.tobytes()]}
            )


def _unpack_blocks(packed: Iterator[Row]) -> Iterator[Block]:
    # Python workers run garbage collection after every task. Excluding the loaded modules from it
    # cuts the runtime of a short epoch by a third.
    gc.freeze()
    return (
        (np.frombuffer(values), np.frombuffer(offsets, np.int32))
        for values, offsets in packed
    )


def _accumulate_gradient(
    layers: list[Layer], rectified: list[bool], sums: np.ndarray, block: Block
):
    (values, offsets), width = block, layers[0][0].shape[1]
    return sums + loss_and_gradient(
        layers, rectified, values.take(np.arange(width)[:, None] + offsets)
    )
