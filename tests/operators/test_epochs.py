import hashlib

import numpy as np
import pytest

from fitloom.operators.epochs import assign_epoch_batches
from tests.comparing import rows


@pytest.mark.parametrize("n_rows", [0, 3, 1002])
def test_batches_are_contiguous_in_hash_order(spark, n_rows):
    df = spark.range(-2, n_rows - 2)
    expected = {key: [] for key in range(-2, n_rows - 2)}
    for epoch in range(4):
        sorted_keys = sorted(
            expected, key=lambda key: hashlib.md5(f"{epoch}:{key}".encode()).hexdigest()
        )
        for batch_idx, batch in enumerate(np.array_split(sorted_keys, 5)):
            for key in batch:
                expected[key].append(batch_idx)
    assert rows(df.select("id", assign_epoch_batches(df, "id", 4, 5))) == list(
        expected.items()
    )
