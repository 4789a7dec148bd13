import tracemalloc

import numpy as np
import pytest
from pyspark.accumulators import AccumulatorParam

from fitloom.llm import blocks, suffix_tree
from fitloom.llm.contexts import ContextTree, Smoothing
from fitloom.llm.packing import RecordPacker
from fitloom.llm.rare_contexts import grow_branches


def test_worker_arrow_batch_size_is_bounded(spark, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, left, right):
            return max(left, right)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    map_batches = blocks.map_batches

    def map_and_measure_batches(df, func, schema):
        return map_batches(
            df, lambda batch: max_batch_bytes.add(batch.nbytes) or func(batch), schema
        )

    monkeypatch.setattr(blocks, "map_batches", map_and_measure_batches)
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat(repeat('a', 5000), id, ' '), 20) text"
    )
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert [
        row.n_known for row in suffix_tree.fit_suffix_tree(docs).score(docs).collect()
    ] == [21] * 200
    assert 0 < max_batch_bytes.value < 9 << 20
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_grow_branches_peak_memory_is_below_input_size():
    rng, n_tokens = np.random.default_rng(0), 600_000
    tree = ContextTree(np.zeros(1, np.uint64), np.zeros(1, int), np.zeros(1, int))
    ids = rng.integers(2, 1000, (n_tokens, 5), np.uint64)
    tokens = {
        "ids": ids,
        "state": np.zeros(n_tokens, np.int32),
        "chance": np.full(n_tokens, 1e-3),
    }
    tracemalloc.start()
    try:
        grow_branches(
            tokens,
            Smoothing(tree, np.ones(1), np.ones(1), 0.85, 0.1),
            0.01,
            RecordPacker(np.zeros(1, np.int64)),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < ids.nbytes


@pytest.mark.parametrize("n_common", [0, 254, 255, 70_000])
def test_packing_round_trips_common_and_rare_words(n_common):
    rng = np.random.default_rng(1)
    hashes = np.append(0, rng.integers(-(2**63), 2**63, n_common + 50))
    packer = RecordPacker(hashes[: n_common + 1])
    words = rng.permutation(np.tile(hashes, 3))
    record_dtype = np.dtype([("word", "<i8"), ("state", "<i4"), ("older", "<u8", (2,))])
    records = {"ids": packer.ids(words).reshape(-1, 3), "state": np.arange(len(hashes))}
    packed = packer.pack(
        records, record_dtype, records["state"], np.array([0, 7, len(hashes)])
    )
    unpacked = packer.unpack(packed, [7, len(hashes) - 7], record_dtype)
    assert np.array_equal(packer.hashes(unpacked["ids"].ravel()).view(np.int64), words)
    assert np.array_equal(unpacked["state"], records["state"])


@pytest.mark.parametrize(
    "keys", [[], [5, 0, 5, 2], [2**63 + 1, 3, 2**63, 2, 2**63 + 1, 2**64 - 1]]
)
def test_sorted_runs_compares_full_64_bit_keys(keys):
    order, runs = blocks.sorted_runs(np.array(keys, np.uint64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert np.diff(runs).tolist() == [keys.count(key) for key in sorted(set(keys))]
