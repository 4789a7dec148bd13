import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import blocks
from fitloom.llm.contexts import Tokens
from fitloom.llm.hashing import KeyIndex, hash_spans
from tests.llm.corpora import lower, words


def test_hash_spans_matches_hash_strings_across_sizes():
    rng = np.random.default_rng(0)
    sizes = rng.permutation(np.arange(70).repeat(5))
    data = rng.integers(0, 256, sizes.sum(), np.uint8)
    offsets = blocks.sizes_to_offsets(sizes)
    assert np.array_equal(
        hash_spans(data, offsets[:-1], sizes),
        blocks.hash_strings(blocks.to_string_array(data, offsets)),
    )


@pytest.mark.parametrize(
    "texts",
    [
        [None, "", " "],
        ["Ab", "cÄ", "x".join(map(chr, range(300))), "\tlast " + "z" * 99],
    ],
)
def test_tokens_are_hashed_words_and_end_markers(texts):
    expected = [word for text in texts for word in (*words(lower(text)), "")]
    assert np.array_equal(
        Tokens.of(pa.array(texts, pa.string())).hashes,
        blocks.hash_strings(pa.array(expected)),
    )


@pytest.mark.parametrize("n_keys", [0, 1, 50_000])
def test_key_lookup_handles_slot_collisions(n_keys):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 100_000), [0, -1]
    )
    indices = np.arange(len(keys))
    assert np.array_equal(
        KeyIndex(keys[:n_keys]).find(keys), np.where(indices < n_keys, indices, -1)
    )
