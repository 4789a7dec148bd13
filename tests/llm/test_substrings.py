import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import substrings
from fitloom.llm.fm_index import FMIndex, WaveletTree
from fitloom.llm.substrings import deduplicate_substrings
from tests.llm.corpora import to_multiset, words


def reference_substring_removal(rows, window):
    def extract_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        )
        yield doc_id, len(words(text)), len(removed_positions), remaining_words


def summary(rows):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text))) for row in rows
    )


@pytest.mark.parametrize(
    "window, per_anchor",
    [(13, substrings.SEGMENTS_PER_ANCHOR), (13, 3), (4, 10), (1, 50)],
)
def test_substring_removal_matches_reference(
    documents, odd_rows, monkeypatch, window, per_anchor
):
    monkeypatch.setattr(substrings, "SEGMENTS_PER_ANCHOR", per_anchor)
    deduped_rows = deduplicate_substrings(documents(odd_rows), window).collect()
    assert summary(deduped_rows) == to_multiset(
        reference_substring_removal(odd_rows, window)
    )
    assert {(row.key, row.spans, row["a.b"]) for row in deduped_rows} == {
        ("key", "spans", "a.b")
    }
    assert all(
        (row.doc_id, row.text) in odd_rows for row in deduped_rows if not row.n_removed
    )


def test_handles_skewed_anchor_shared_by_many_distinct_windows(documents, monkeypatch):
    monkeypatch.setattr(substrings, "SEGMENTS_PER_ANCHOR", 20)
    rng = random.Random(9)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=60)))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert summary(deduplicate_substrings(documents(rows)).collect()) == to_multiset(
        reference_substring_removal(rows, 13)
    )


def test_preserves_whitespace_in_remaining_text(documents):
    rows = [(1, "a b c d"), (2, "Title\n\na  b\tc d end.\nLast line\n")]
    result = deduplicate_substrings(documents(rows), 3).filter("doc_id = 2").first()
    assert result.text == "Title\n\nend.\nLast line\n" and [
        tuple(span) for span in result.removed
    ] == [(1, 5)]


def test_empty_table(documents):
    assert deduplicate_substrings(documents([])).collect() == []


def test_wavelet_tree_matches_linear_scan_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 5000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, symbols.max() + 1, 500)
    lows = rng.integers(0, 5001, 500)
    highs = np.minimum(lows + rng.integers(0, 4, 500) ** 5, 5000)
    for positions, ranks in zip((lows, highs), tree.ranks(query_symbols, lows, highs)):
        assert ranks.tolist() == [
            (symbols[:pos] == symbol).sum()
            for symbol, pos in zip(query_symbols, positions)
        ]
    bounds = np.minimum(rng.zipf(1.5, 500) - 1, symbols.max() + 1)
    expected = [
        (symbols[low:high] < bound).any()
        for bound, low, high in zip(bounds, lows, highs)
    ]
    assert tree.holds_smaller(bounds, lows, highs).tolist() == expected
    assert tree.n_bits <= sum(
        n * (math.log2(5000 / n) + 1) for n in Counter(symbols).values()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=12)),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    rows, threshold
):
    doc_ids, texts = map(list, zip(*rows))
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = np.cumsum([0, *map(len, texts)])
    index = FMIndex(symbols, offsets, np.array(doc_ids))
    actual = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:], np.array(doc_ids), threshold
    )
    expected = []
    for row_index, (doc_id, text) in enumerate(rows):
        earlier_text = "|".join(
            other_text for other_id, other_text in rows if other_id < doc_id
        )
        for stop in range(len(text), 0, -1):
            start = next(
                start for start in range(stop + 1) if text[start:stop] in earlier_text
            )
            expected += [(row_index, start, stop)] * (stop - start >= threshold)
            if start == 0:
                break
    assert list(zip(*actual)) == expected
