import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from fitloom.llm import simhash
from fitloom.llm.components import connected_components
from fitloom.llm.golay import nearby_codewords
from fitloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import to_multiset, lower, generate_text, words


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = (
        [" ".join(tokens[n : n + 3]) for n in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    )
    return reference_roots(fingerprints, edges)


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(11)
    original = generate_text(rng, 1500)
    return odd_rows + [
        (6000 + n, f"{original} {generate_text(rng, 1 + n % 9)}") for n in range(60)
    ]


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_groups(fingerprints, 2)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, value, min_doc_ids[roots[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ], min_doc_ids


def test_groups_match_all_pairs_reference(documents, rows):
    expected, groups = reference_components(rows)
    assert to_multiset(near_duplicate_groups(documents(rows)).collect()) == to_multiset(
        expected
    )
    assert len(groups) < len({fingerprint for _, fingerprint, _ in expected})


def test_deduplication_keeps_one_row_per_group(documents, rows):
    deduped_rows = drop_near_duplicates(documents(rows)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        reference_components(rows)[1].values()
    )
    assert to_multiset(deduped_rows) <= to_multiset(documents(rows).collect())


@pytest.mark.parametrize(
    "max_distance, per_key",
    [(2, 999), (2, 1), (2, 8), (1, 2), (3, 1), (4, 999), (4, 8), (0, 8)],
)
def test_edges_respect_max_distance_and_preserve_components(
    frame, monkeypatch, max_distance, per_key
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_KEY", per_key)
    rng = random.Random(max_distance)
    fingerprints = []
    for size in [80] + [2] * 300:
        centre = rng.getrandbits(64)
        fingerprints += [
            to_signed_int64(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
            )
            for _ in range(size)
        ]
    edges = find_near_duplicate_edges(
        frame(zip(fingerprints), "fingerprint bigint"), max_distance
    ).collect()
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_roots(fingerprints, edges) == reference_groups(
        fingerprints, max_distance
    )


def test_words_within_hamming_distance_two_share_a_golay_key(frame):
    rng = random.Random(12)
    flip_masks = [1 << i | 1 << j for i in range(23) for j in range(i + 1)]
    pairs = [
        (word, word ^ mask)
        for word in rng.sample(range(1 << 23), 40)
        for mask in flip_masks
    ]
    keys = frame(pairs, "a bigint, b bigint").select(
        nearby_codewords(col("a")), nearby_codewords(col("b"))
    )
    assert all(
        set(a) & set(b) and len(b) in (1, 6) and max(b) < 4096
        for a, b in keys.collect()
    )


def test_connected_components_of_paths_stars_and_cliques(frame):
    nodes = random.Random(13).sample(range(-1000, 1000), 400)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:390]),
        *combinations(nodes[390:], 2),
    ]
    actual = connected_components(
        frame(edges + [edges[0], (5000, 5000)], "a bigint, b bigint")
    ).collect()
    assert to_multiset(actual) == to_multiset(
        item for item in reference_roots(nodes, edges).items() if item[0] != item[1]
    )


def test_empty_table(documents):
    assert (
        near_duplicate_groups(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )
