import random
import re

import pytest

from fitloom.llm.decontamination import contamination_report, drop_contaminated
from fitloom.operators import joins
from tests.llm.corpora import to_multiset, lower, generate_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_report(rows, items, window=10):
    ngram_index = {}
    for item_id, text in items:
        tokens = re.findall(WORD_PATTERN, lower(text))
        for start in range(max(1, len(tokens) - window + 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = re.findall(WORD_PATTERN, lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), frozenset(hit_positions)


def collect_report(report):
    for row in report.collect():
        hit_positions = frozenset(pos for span in row.spans for pos in range(*span))
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        yield row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), hit_positions


@pytest.fixture(scope="module")
def leaky(odd_rows):
    rng = random.Random(2)
    item_words = generate_text(rng, 30).split()
    null_id_text = generate_text(rng, 12)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (3, "One"),
        (4, "la, LA!"),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (None, null_id_text),
        (3, "no break field"),
        (7, "alpha beta gamma delta"),
        (7, "alpha beta gamma delta"),
    ]
    injected_texts = [
        "-".join(item_words).replace("w", "W"),
        " ".join(item_words[:9]),
        " ".join(item_words[20:]) + " tail",
        " ".join(item_words[:11] + ["gap"] + item_words[11:25]),
        " ".join(reversed(item_words)),
        " ".join(item_words).replace("É", "é"),
        f"{null_id_text} {null_id_text}",
        "alpha beta gamma",
        "x alpha beta gamma delta",
    ]
    return odd_rows + list(enumerate(injected_texts, 10_000)), items


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_report_matches_reference(documents, leaky, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows, items = leaky
    report = contamination_report(documents(rows), documents(items, ITEMS_SCHEMA))
    assert to_multiset(collect_report(report)) == to_multiset(
        reference_report(rows, items)
    )


def test_only_contaminated_rows_are_dropped(documents, leaky):
    rows, items = leaky
    clean_df = drop_contaminated(documents(rows), documents(items, ITEMS_SCHEMA))
    expected = [
        row for row, result in zip(rows, reference_report(rows, items)) if not result[2]
    ]
    assert 0 < len(expected) < len(rows) and to_multiset(
        clean_df.collect()
    ) == to_multiset(documents(expected).collect())


def test_empty_tables(documents):
    rows = [(1, "a b"), (2, None)]
    assert to_multiset(
        collect_report(
            contamination_report(documents(rows), documents([], ITEMS_SCHEMA))
        )
    ) == to_multiset(reference_report(rows, []))
    assert (
        contamination_report(
            documents([]), documents([(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
