"""Data-parallel mini-batch training with evaluation, resumable checkpoints and early stopping.

Each shard trains on its own rows in shuffled mini-batches, and the shards' weights are averaged a fixed number of times
per epoch (Zinkevich et al., 2010). This takes one Spark job per averaging round instead of one per mini-batch. The
first job of an epoch also evaluates its starting weights, so evaluation needs no extra pass.

The number of shards depends only on the data, so the trained model is independent of cluster size.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.descent import Optimizer
from fitloom.models.selection import find_early_stopping_index
from fitloom.runtime import noise
from fitloom.runtime.batches import add
from fitloom.runtime.shards import Block, cached_shards, min_shard_count
from fitloom.runtime.storage import exists, read_bytes, write_bytes
from fitloom.sources.versioned import ModelStateStore

SHARDS = 8
_MIN_ROWS_PER_SHARD = 1000


def choose_shard_count(n_rows: int, width: int) -> int:
    """Return ``SHARDS``, reduced if the shards would be too small or increased if they would not fit in a task."""
    return max(
        1, min(SHARDS, n_rows // _MIN_ROWS_PER_SHARD), min_shard_count(n_rows, width)
    )


@dataclass
class TrainingState:
    """The state of a run after ``epoch`` epochs, with the per-epoch metrics ``log`` and the ``best`` weights so far."""

    weights: np.ndarray
    optimizer: Optimizer
    n_shards: int
    epoch: int = 0
    best: np.ndarray | None = None
    log: list[dict[str, float]] = field(default_factory=list)


class CheckpointManager:
    """Saves and loads a run's checkpoints. Until ``finish`` is called, training resumes from the latest one.

    ``settings`` holds everything besides the input rows that affects the result, as JSON-serializable values.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: dict | None = None):
        self._spark = spark
        self._states = ModelStateStore(spark, folder)
        self._finished = f"{folder}/finished"
        self._settings = settings or {}
        self._claim = f"{folder}/run.json"

    def claim(self, rows: DataFrame) -> None:
        """Record the run's settings and data checksum, or raise ``ValueError`` if they differ from the saved ones."""
        checksum = rows.agg(
            count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
        ).first()
        current = json.loads(
            json.dumps(self._settings | {"rows": [str(value) for value in checksum]})
        )
        if not exists(self._spark, self._claim):
            write_bytes(self._spark, self._claim, json.dumps(current).encode())
        saved = json.loads(read_bytes(self._spark, self._claim))
        if changed := sorted(
            name for name in current | saved if current.get(name) != saved.get(name)
        ):
            raise ValueError(
                f"{self._states.folder} holds a run with other {', '.join(changed)}. Use a new folder."
            )

    @property
    def is_finished(self) -> bool:
        return exists(self._spark, self._finished)

    def save(self, state: TrainingState) -> None:
        optimizer = state.optimizer
        arrays = {
            "weights": state.weights,
            "best": state.best,
            "velocity": optimizer.velocity,
            "squares": optimizer.squares,
        }
        counts = [state.n_shards, state.epoch, optimizer.steps_taken]
        self._states.save(
            state.epoch, {**arrays, "counts": counts, "log": json.dumps(state.log)}
        )

    def load(self, optimizer: Optimizer) -> TrainingState | None:
        if (saved := self._states.latest()) is None:
            return None
        n_shards, epoch, steps_taken = saved["counts"].tolist()
        velocity, squares = (
            saved[name] if saved[name].ndim else saved[name].item()
            for name in ("velocity", "squares")
        )
        optimizer = replace(
            optimizer, steps_taken=steps_taken, velocity=velocity, squares=squares
        )
        return TrainingState(
            saved["weights"],
            optimizer,
            n_shards,
            epoch,
            saved["best"],
            json.loads(saved["log"].item()),
        )

    def finish(self) -> None:
        """Mark the run as finished, so that the latest checkpoint is the final model and is no longer resumed."""
        write_bytes(self._spark, self._finished, b"")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training stops early after ``patience`` epochs without an improvement in ``loss``.

    ``averages`` is the number of weight averaging rounds per epoch. ``measures_all`` includes the training rows in
    evaluation.
    """

    optimizer: Optimizer
    epochs: int
    batch_size: int = 50
    patience: int | None = None
    save_every: int = 1
    seed: int = DEFAULT_SEED
    averages: int = 1
    measures_all: bool = False

    def run(
        self,
        rows: DataFrame,
        n_shards: int,
        weights: np.ndarray,
        gradient: Callable[[np.ndarray, Block], np.ndarray],
        evaluate: Callable[[np.ndarray, Block], dict[str, float]],
        checkpoints: CheckpointManager | None = None,
        prepare: Callable[[Block], Block] | None = None,
    ) -> TrainingState:
        """Train on the rows where ``validates`` is false and evaluate on the rest, or on all if none are held out.

        ``gradient`` receives a mini-batch. ``evaluate`` returns metrics summed over a block, including ``loss``, which
        are logged as means. A run resumed from ``checkpoints`` gives exactly the same result as an uninterrupted one.
        """
        if checkpoints:
            checkpoints.claim(rows)
        saved = checkpoints.load(self.optimizer) if checkpoints else None
        state = saved or TrainingState(weights, self.optimizer, n_shards)
        if checkpoints and checkpoints.is_finished:
            return state
        evaluate_all = self.measures_all or rows.filter("validates").isEmpty()
        with cached_shards(rows, state.n_shards, prepare) as shards:

            def run_round(round_index: int) -> dict:
                start_state = replace(state, best=None, log=[])
                return shards.sum_shards(
                    lambda blocks: self._part(
                        blocks,
                        start_state,
                        round_index,
                        gradient,
                        evaluate,
                        evaluate_all,
                    )
                )

            while not self._has_ended(state):
                sums = run_round(0)
                if state.epoch > len(state.log):
                    self._record(state, sums, checkpoints)
                if not self._has_ended(state):
                    if not sums.get("n_trained"):
                        raise ValueError("There are no rows to train on.")
                    for round_index in range(self.averages):
                        self._average(
                            state, run_round(round_index) if round_index else sums
                        )
                    state.epoch += 1
        if checkpoints:
            checkpoints.finish()
        return state

    def _has_ended(self, state: TrainingState) -> bool:
        losses = [entry["loss"] for entry in state.log]
        return len(losses) >= self.epochs or bool(
            self.patience and find_early_stopping_index(losses, self.patience)
        )

    def _record(
        self, state: TrainingState, sums: dict, checkpoints: CheckpointManager | None
    ) -> None:
        entry = {
            name: float(total / sums["n_measured"])
            for name, total in sums["measured"].items()
        }
        if all(entry["loss"] < previous["loss"] for previous in state.log):
            state.best = state.weights
        state.log.append(entry)
        if checkpoints and (
            state.epoch % self.save_every == 0 or self._has_ended(state)
        ):
            checkpoints.save(state)

    @staticmethod
    def _average(state: TrainingState, sums: dict) -> None:
        if sums.get("n_trained"):
            state.weights, velocity, squares, steps = (
                total / sums["n_trained"] for total in sums["state"]
            )
            optimizer_state = {
                "velocity": velocity,
                "squares": squares,
                "steps_taken": round(steps),
            }
            state.optimizer = replace(state.optimizer, **optimizer_state)

    def _minibatches(
        self, block: Block, epoch: int, round_index: int
    ) -> Iterator[Block]:
        """Yield this round's shuffled, evenly sized mini-batches of a block's training rows.

        Row keys are rehashed every epoch so that they can seed random noise.
        """
        block = {
            **block,
            "key": noise.random_bits(noise.random_bits(block["key"], self.seed), epoch),
        }
        order = block["key"].argsort()
        if len(order := order[~block["validates"][order]]):
            for indices in np.array_split(
                order, math.ceil(len(order) / self.batch_size)
            )[round_index :: self.averages]:
                yield {name: values[indices] for name, values in block.items()}

    def _part(
        self,
        blocks: Iterator[Block],
        start_state: TrainingState,
        round_index: int,
        gradient,
        evaluate,
        evaluate_all: bool,
    ) -> dict:
        weights, optimizer, n_trained, sums = (
            start_state.weights,
            replace(start_state.optimizer),
            0,
            {},
        )
        for block in blocks:
            eval_indices = np.flatnonzero(block["validates"] | evaluate_all)
            if start_state.epoch and not round_index and len(eval_indices):
                metrics = evaluate(
                    start_state.weights,
                    {name: values[eval_indices] for name, values in block.items()},
                )
                sums = add(sums, {"n_measured": len(eval_indices), "measured": metrics})
            if start_state.epoch < self.epochs:
                for batch in self._minibatches(block, start_state.epoch, round_index):
                    weights = optimizer.step(
                        weights, lambda params, batch=batch: gradient(params, batch)
                    )
                    n_trained += len(batch["key"])
        if n_trained:
            state = (
                weights,
                optimizer.velocity,
                optimizer.squares,
                optimizer.steps_taken,
            )
            sums |= {
                "n_trained": n_trained,
                "state": tuple(value * n_trained for value in state),
            }
        return sums
