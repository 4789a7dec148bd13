import base64
import random
import string
import struct
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fitloom.llm.syncmers import ClosedSyncmers
from tests.llm.corpora import generate_text

PAIRS_SCHEMA = "a string, b string"


def decode_anchors(fingerprint):
    hashes, gaps = zip(*struct.iter_unpack("<IB", base64.b64decode(fingerprint)))
    return list(zip(accumulate(gaps), hashes))


def reference_positions(data, k, s):
    hashes = [
        (int.from_bytes(data[n : n + s], "little") * 0x9E3779B97F4A7C15 % 2**64) >> 32
        for n in range(len(data))
    ]
    return [
        n
        for n in range(len(data) - k + 1)
        if min(hashes[n : n + k - s + 1]) in (hashes[n], hashes[n + k - s])
    ]


@pytest.mark.parametrize("k, s", [(40, 6), (20, 6), (13, 8), (2, 1)])
def test_anchors_are_context_independent_closed_syncmers(documents, odd_rows, k, s):
    rows = (
        documents(odd_rows)
        .select("text", ClosedSyncmers(k, s).fingerprint("text"))
        .collect()
    )
    hash_by_kmer = {}
    for text, fingerprint in rows:
        data = (text or "").encode()
        expected = reference_positions(data, k, s)
        assert [position for position, _ in decode_anchors(fingerprint)] == (
            expected or [0]
        )
        for position, value in decode_anchors(fingerprint):
            assert (
                hash_by_kmer.setdefault(
                    data[position : position + k] if expected else (data,), value
                )
                == value
            )
    assert len(rows) == len(odd_rows) and len(set(hash_by_kmer.values())) > 0.999 * len(
        hash_by_kmer
    )


def test_similarity_reflects_text_overlap(frame):
    rng, scheme = random.Random(3), ClosedSyncmers()
    first, second, third = (generate_text(rng, 600) for _ in range(3))
    cases = [
        (first, first, 1, 1),
        (first, "A new start. " + first, 0.98, 1),
        (first + second, second + first, 0.97, 1),
        (first + second, first + third, 0.45, 0.55),
        (first, second, 0, 0),
        ("z" * 200_000, "z" * 100_000, 0.66, 0.67),
        ("short", "short", 1, 1),
        ("short", "shore", 0, 0),
        (None, "", 1, 1),
        (None, first, 0, 0),
    ]
    similarity_col = scheme.likeness(scheme.fingerprint("b"), scheme.fingerprint("a"))
    rows = (
        frame([case[:2] for case in cases], PAIRS_SCHEMA)
        .select(scheme.compare("a", b="b"), similarity_col)
        .collect()
    )
    for (a, b, lower_bound, upper_bound), (comparison, fingerprint_similarity) in zip(
        cases, rows, strict=True
    ):
        assert (
            lower_bound
            <= comparison.b.likeness
            == fingerprint_similarity
            <= upper_bound
        )
        assert (comparison.fingerprint == comparison.b.fingerprint) == (
            (a or "") == (b or "")
        )


@pytest.mark.parametrize(
    "scheme, length", [(ClosedSyncmers(), 33), (ClosedSyncmers(40, 6), 73)]
)
def test_short_shared_passage_guarantees_nonzero_similarity(frame, scheme, length):
    rng = random.Random(18)

    def generate_string(alphabet, n):
        return "".join(rng.choices(alphabet, k=n))

    passages = [generate_string(string.ascii_lowercase, length) for _ in range(500)]
    alphabets = (string.ascii_uppercase, string.digits)
    pairs = [
        tuple(
            generate_string(chars, 80) + passage + generate_string(chars, 80)
            for chars in alphabets
        )
        for passage in passages
    ]
    assert (
        frame(pairs, PAIRS_SCHEMA)
        .select(F.min(scheme.compare("a", b="b").b.likeness))
        .first()[0]
        > 0
    )


def test_copy_with_an_edit_every_40_characters_remains_similar(frame):
    text = generate_text(random.Random(19), 600)
    # Synthetic text, deliberately corrupted for the test.
    corrupted = "".join("#" if pos % 40 == 0 else char for pos, char in enumerate(text))
    assert (
        frame([(text, corrupted)], PAIRS_SCHEMA)
        .select(ClosedSyncmers().compare("a", b="b"))
        .first()[0]
        .b.likeness
        > 0.4
    )


def test_shared_spans_locate_a_passage(frame):
    rng, scheme = random.Random(4), ClosedSyncmers()
    passage = generate_text(rng, 200)
    a, b = (
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 50)}" for n in (20, 90)
    )
    spans_col = scheme.shared_spans(scheme.fingerprint("a"), scheme.fingerprint("b"))
    ((start_a, start_b, length),) = (
        frame([(a, b)], PAIRS_SCHEMA).select(spans_col).first()[0]
    )
    assert (
        a.encode()[start_a : start_a + length] == b.encode()[start_b : start_b + length]
    )
    assert length >= len(passage.encode()) - 2 * (scheme.k - scheme.s)


def test_null_fingerprints_and_empty_tables(documents):
    scheme, null_col = ClosedSyncmers(), lit(None)
    pairs = [
        (null_col, scheme.fingerprint("text")),
        (scheme.fingerprint("text"), null_col),
        (null_col, null_col),
    ]
    assert tuple(
        documents([(1, "a")])
        .select(*(scheme.likeness(*pair) for pair in pairs))
        .first()
    ) == (0, 0, 0)
    assert documents([]).select(scheme.compare("text", same="text")).collect() == []
