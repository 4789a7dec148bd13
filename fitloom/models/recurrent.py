"""Inference with pretrained basic RNN, LSTM and GRU cells over sequences of any length.

A recurrence is sequential, but with skewed data one sequence may hold a large share of all rows. Sequences are
therefore split into segments that run in parallel from a zero state. A segment is recomputed whenever its initial state
differs from its predecessor's final state. The influence of the initial state decays, so this typically converges in a
few iterations, and at worst in one iteration per segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from fitloom.functions.vectors import scale, squared_distance
from fitloom.models.numerics import sigmoid
from fitloom.operators import ordering
from fitloom.operators.columns import explode_cases
from fitloom.operators.joins import upsert
from fitloom.runtime.batches import apply_arrow_udf, to_arrow, to_numpy
from fitloom.runtime.frames import column
from fitloom.runtime.storage import pin

GATES = {"basic": "h", "lstm": "ifog", "gru": "zrg"}
STEPS_PER_SEGMENT = 512
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Cell:
    """A recurrent cell, defined by its type and each gate's input weights, recurrent weights and bias."""

    kind: str
    gates: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, tensors: dict[str, np.ndarray], kind: str) -> "Cell":
        """Load a cell from the ``wx``, ``wh`` and ``bias`` tensors under ``<kind>/<gate>/``."""
        return cls(
            kind,
            {
                g: tuple(
                    tensors[f"{kind}/{g}/{param}"] for param in ("wx", "wh", "bias")
                )
                for g in GATES[kind]
            },
        )

    @property
    def units(self) -> int:
        return len(next(iter(self.gates.values()))[2])

    def step(
        self, x: np.ndarray, h: np.ndarray, c: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next hidden state ``h`` and cell state ``c``. Only an LSTM uses the cell state."""

        def compute_gate(name: str, state: np.ndarray = h) -> np.ndarray:
            input_weights, recurrent_weights, bias = self.gates[name]
            return x @ input_weights + state @ recurrent_weights + bias

        if self.kind == "basic":
            return np.tanh(compute_gate("h")), c
        if self.kind == "lstm":
            c = sigmoid(compute_gate("f")) * c + sigmoid(compute_gate("i")) * np.tanh(
                compute_gate("g")
            )
            return sigmoid(compute_gate("o")) * np.tanh(c), c
        update_gate = sigmoid(compute_gate("z"))
        return (1 - update_gate) * h + update_gate * np.tanh(
            compute_gate("g", sigmoid(compute_gate("r")) * h)
        ), c


def _run_segments(
    cells: Sequence[Cell], segments: pa.ListArray, initial_states: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batch of segments in lockstep and return their final states and every cell's per-step outputs."""
    inputs = to_numpy(segments.flatten(), float)
    lengths = np.diff(segments.offsets.to_numpy())
    offsets = lengths.cumsum() - lengths
    states = (
        to_numpy(initial_states, float).reshape(len(lengths), len(cells), 2, -1).copy()
    )
    outputs = np.empty((len(inputs), len(cells), states.shape[-1]))
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths > step)
        row_idx = offsets[active] + step
        for cell_idx, cell in enumerate(cells):
            h, c = cell.step(
                inputs[row_idx],
                states[active, cell_idx, 0],
                states[active, cell_idx, 1],
            )
            (
                states[active, cell_idx, 0],
                states[active, cell_idx, 1],
                outputs[row_idx, cell_idx],
            ) = (h, c, h)
    return states.reshape(len(lengths), -1), outputs.reshape(len(inputs), -1)


class RecurrentRun:
    """Runs cells of equal hidden size over the ordered inputs of each ``key``, starting from zero states."""

    def __init__(
        self,
        steps: DataFrame,
        key: str,
        order_by: ordering.Order,
        input_col: str,
        cells: Sequence[Cell],
    ):
        self._key = key
        self._cells = list(cells)
        self._units = cells[0].units
        indexed_df = ordering.scan(
            steps,
            {"_place": ordering.position(), "_size": ordering.group_size()},
            order_by,
            key,
        )
        sorted_inputs = sort_array(
            collect_list(struct("_place", column(input_col).alias("x")))
        )["x"]
        segment = ordering.integer_divide("_place", STEPS_PER_SEGMENT).alias("segment")
        segments_df = indexed_df.groupBy(
            column(key).alias("key"), segment, "_size"
        ).agg(sorted_inputs.alias("inputs"))
        initial_df = self._run(
            segments_df.withColumn(
                "start", array_repeat(lit(0.0), 2 * len(cells) * self._units)
            )
        )
        is_multi_segment = col("_size") > STEPS_PER_SEGMENT
        self._segments = initial_df.filter(~is_multi_segment).unionByName(
            self._settle(initial_df.filter(is_multi_segment))
        )

    def _run(self, segments_df: DataFrame) -> DataFrame:
        cells = self._cells

        def summarise(inputs: pa.ListArray, initial_states: pa.Array) -> dict:
            final_states, outputs = _run_segments(cells, inputs, initial_states)
            offsets = inputs.offsets.to_numpy()
            return {
                "end": final_states,
                "sums": np.add.reduceat(outputs, offsets[:-1] - offsets[0]),
            }

        segment_summary = apply_arrow_udf(
            summarise, "end array<double>, sums array<double>", "inputs", "start"
        )
        return pin(segments_df.withColumn("run", segment_summary))

    def _settle(self, segments_df: DataFrame) -> DataFrame:
        updated_df = segments_df
        while True:
            previous_states_df = updated_df.selectExpr(
                "key", "segment + 1 AS segment", "run.end AS given"
            )
            joined_df = segments_df.join(previous_states_df, ["key", "segment"])
            stale_df = joined_df.filter(
                squared_distance("start", "given") > _CONVERGENCE_TOLERANCE**2
            )
            updated_df = self._run(
                stale_df.withColumn("start", col("given")).drop("given")
            )
            if not updated_df.count():
                return segments_df
            segments_df = pin(upsert(segments_df, updated_df, ["key", "segment"]))

    def _of_cell(self, values: str, cell_idx: int, stride: int = 1):
        return F.slice(values, cell_idx * stride * self._units + 1, self._units)

    def summary(self) -> DataFrame:
        """Return ``seq_length``, ``final_state`` and ``mean_output`` for each key and ``cell``."""
        sum_exprs = ", ".join(
            f"sum(run.sums[{i}])" for i in range(len(self._cells) * self._units)
        )
        totals_df = self._segments.groupBy("key", "_size").agg(
            max_by("run.end", "segment").alias("end"),
            expr(f"array({sum_exprs}) AS sums"),
        )
        columns_by_cell = {
            cell.kind: {
                "final_state": self._of_cell("end", cell_idx, stride=2),
                "mean_output": scale(self._of_cell("sums", cell_idx), 1 / col("_size")),
            }
            for cell_idx, cell in enumerate(self._cells)
        }
        exploded_df = explode_cases(totals_df, "cell", columns_by_cell)
        return exploded_df.select(
            col("key").alias(self._key),
            "cell",
            col("_size").alias("seq_length"),
            "final_state",
            "mean_output",
        )

    def features(self) -> DataFrame:
        """Concatenate the final hidden states of all cells into one classifier ``features`` vector per key."""
        last_segments_df = self._segments.filter(
            (col("segment") + 1) * STEPS_PER_SEGMENT >= col("_size")
        )
        states = [
            self._of_cell("run.end", cell_idx, stride=2)
            for cell_idx in range(len(self._cells))
        ]
        return last_segments_df.select(
            col("key").alias(self._key), concat(*states).alias("features")
        )

    def every_step(self) -> DataFrame:
        """Return the ``output`` of every time step, with one row per key, zero-based ``position`` and ``cell``."""
        cells = self._cells

        def compute_step_outputs(
            inputs: pa.ListArray, initial_states: pa.Array
        ) -> pa.Array:
            offsets = inputs.offsets.to_numpy()
            outputs = to_arrow(
                _run_segments(cells, inputs, initial_states)[1], pa.list_(pa.float64())
            )
            return pa.ListArray.from_arrays(offsets - offsets[0], outputs)

        step_outputs = apply_arrow_udf(
            compute_step_outputs, "array<array<double>>", "inputs", "start"
        )
        steps_df = self._segments.select(
            "key", "segment", posexplode(step_outputs).alias("at", "outputs")
        )
        exploded_df = explode_cases(
            steps_df,
            "cell",
            {
                cell.kind: {"output": self._of_cell("outputs", i)}
                for i, cell in enumerate(cells)
            },
        )
        position = (col("segment") * STEPS_PER_SEGMENT + col("at")).alias("position")
        return exploded_df.select(
            col("key").alias(self._key), position, "cell", "output"
        )
