"""Network parameters as a table of ``tensor_name``, ``dims`` and ``weights`` flattened in row-major order."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, substring_index

from fitloom.runtime.batches import to_numpy
from fitloom.runtime.frames import SizeLimitError, create_local_dataframe

MAX_PARAMETERS = 50_000_000


def load_tensors(df: DataFrame, *scopes: str) -> dict[str, np.ndarray]:
    """Load tensors named ``<scope>/...`` (default: all) as float64. Size is limited because every task gets a copy."""
    if scopes:
        df = df.filter(substring_index("tensor_name", "/", 1).isin(*scopes))
    if (df.agg(F.sum(size("weights") + 1)).collect()[0][0] or 0) > MAX_PARAMETERS:
        raise SizeLimitError(f"More than {MAX_PARAMETERS:,} network parameters.")
    table = df.select("tensor_name", "dims", "weights").toArrow()
    tensors = {}
    for name, dims, weights in zip(
        table["tensor_name"].to_pylist(), table["dims"].to_pylist(), table["weights"]
    ):
        if len(weights) != math.prod(dims):
            raise ValueError(
                f"Tensor {name} has {len(weights)} values, which do not fill {dims}."
            )
        tensors[name] = to_numpy(weights.values, np.float64).reshape(dims)
    return tensors


def create_tensor_table(
    spark: SparkSession, tensors: dict[str, np.ndarray]
) -> DataFrame:
    """Convert named tensors to a DataFrame in the format that ``load_tensors`` reads."""
    rows = [
        (name, list(tensor.shape), tensor.astype(np.float64).ravel())
        for name, tensor in tensors.items()
    ]
    return create_local_dataframe(
        spark, rows, "tensor_name string, dims array<int>, weights array<double>"
    )
