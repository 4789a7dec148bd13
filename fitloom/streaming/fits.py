"""Incrementally update least-squares models and principal components without retaining the input rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fitloom.operators.moments import Moments, vector_moments
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.sources.versioned import ModelStateStore
from fitloom.streaming.runner import run_foreach_batch


def accumulate_moments(
    stream_df: DataFrame,
    vector_col: ColumnOrName,
    folder: str,
    solve: Callable[[Moments], dict] | None = None,
) -> Moments | None:
    """Merge each micro-batch into the stored moments and return the total, or ``None`` if no rows ever arrived.

    Moments merge exactly, so the result equals a single fit on all rows. Each running total is saved under its batch
    id, together with any arrays that ``solve`` derives from it, so a replayed batch is not counted twice.
    """
    state_store = ModelStateStore(stream_df.sparkSession, f"{folder}/states")

    def load_moments() -> Moments | None:
        state = state_store.latest()
        return state and Moments(int(state["count"]), state["mean"], state["scatter"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in state_store.numbers() and (
            batch_moments := vector_moments(batch_df, "vector")
        ):
            total = (
                previous + batch_moments
                if (previous := load_moments())
                else batch_moments
            )
            state_store.save(
                batch_id, {**vars(total), **(solve(total) if solve else {})}
            )

    run_foreach_batch(
        stream_df.select(column(vector_col).alias("vector")), folder, process_batch
    )
    return load_moments()
