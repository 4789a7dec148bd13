import random
from itertools import combinations, cycle, product

import numpy as np
import pytest

from fitloom.llm import toxicity
from fitloom.llm.factorization import FactorizationMachine, FeatureSets, fit_machine
from fitloom.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpora import to_multiset, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults mapped to group names. In the interaction tests, an insult is toxic only when paired with its group.
SLURS = {"grobnik": "velmari", "snurfle": "oskandi", "plonkid": "tarvesh"}


def corpus(rng, n_docs, make_case):
    """Generate filler documents and labels, calling ``make_case`` for each document's injected words and label."""
    rows, labels = [], []
    for doc_id in range(n_docs):
        injected_words, is_toxic = make_case()
        tokens = generate_text(rng, rng.randrange(10, 120)).split() + injected_words
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


def accuracy(model, docs, labels):
    scores = dict(docs.select("doc_id", model.score()).collect())
    return np.mean([(scores[doc_id] >= 0.5) == is_toxic for doc_id, is_toxic in labels])


def test_learns_interactions_that_a_linear_model_misses(documents):
    rng = random.Random(6)

    def make_case():
        if rng.random() < 0.5:
            return [], False
        insult = rng.choice(list(SLURS))
        group = rng.choice(list(SLURS.values()))
        return [insult, group], SLURS[insult] == group

    rows, labels = corpus(rng, 3000, make_case)
    docs = documents(rows)
    train_labels = documents(labels[600:], LABELS_SCHEMA)
    assert accuracy(fit_toxicity(docs, train_labels), docs, labels[:600]) > 0.99
    assert (
        accuracy(fit_toxicity(docs, train_labels, n_factors=0), docs, labels[:600])
        < 0.9
    )


def test_selects_terms_that_are_predictive_only_in_pairs(documents):
    rng, insults = random.Random(17), list(SLURS)[:2]
    pairs = cycle(product(insults, [SLURS[insult] for insult in insults]))

    def make_case():
        insult, group = next(pairs)
        return [insult, group], SLURS[insult] == group

    rows, labels = corpus(rng, 1600, make_case)
    docs = documents(rows)
    train_labels = documents(labels[400:], LABELS_SCHEMA)
    paired_model = fit_toxicity(docs, train_labels)
    baseline = fit_toxicity(docs, train_labels, max_paired=0)
    assert (
        accuracy(paired_model, docs, labels[:400]) > 0.99
        and accuracy(baseline, docs, labels[:400]) < 0.6
    )
    # Expect the four injected words plus two stems each, and no filler words.
    assert len(set(paired_model.buckets) - set(baseline.buckets)) == 12


def test_learns_interactions_when_single_terms_exhaust_max_terms(documents):
    rng, insults = random.Random(20), list(SLURS)[:2]
    pairs = product(insults, [SLURS[insult] for insult in insults])
    # The last made-up insult is toxic on its own; it and its two stems exhaust ``max_terms``.
    cases = cycle(
        [
            *(([insult, group], SLURS[insult] == group) for insult, group in pairs),
            (["plonkid"], True),
        ]
    )
    rows, labels = corpus(rng, 2000, lambda: next(cases))
    docs = documents(rows)
    model = fit_toxicity(docs, documents(labels[400:], LABELS_SCHEMA), max_terms=3)
    assert accuracy(model, docs, labels[:400]) > 0.99


def test_edge_case_rows_are_scored_by_text(spark, documents, odd_rows, tmp_path):
    rng = random.Random(7)
    variants = [insult + suffix for insult in SLURS for suffix in ("", "r", "ry")]
    rows, labels = corpus(
        rng,
        600,
        lambda: ([rng.choice(variants)], True) if rng.random() < 0.15 else ([], False),
    )
    labels += [(None, 1), (1, None), labels[2], (99_999, 1)]
    model = fit_toxicity(
        documents(rows + [rows[0], (None, "x"), (3, None)]),
        documents(labels, LABELS_SCHEMA),
        max_rows=500,
    )
    model.save(spark, str(tmp_path))
    model = ToxicityModel.load(spark, str(tmp_path))
    toxic_rows = [
        (1, "«GROBNIK»!"),
        (2, "you,snurfles"),
        (None, generate_text(rng, 20_000) + " plonkid"),
    ]
    assert to_multiset(
        model.drop_toxic(documents(odd_rows + toxic_rows)).collect()
    ) == to_multiset(documents(odd_rows).collect())
    (score,) = {
        row[0]
        for row in documents([(1, None), (2, ""), (3, "unseen")])
        .select(model.score())
        .collect()
    }
    assert 0 < score < 0.1


def test_max_terms_limits_model_size(documents):
    rng = random.Random(8)
    rows, labels = corpus(
        rng, 300, lambda: (list(SLURS), True) if rng.random() < 0.3 else ([], False)
    )
    assert (
        len(
            fit_toxicity(
                documents(rows), documents(labels, LABELS_SCHEMA), max_terms=4
            ).buckets
        )
        == 4
    )


def test_downsamples_near_duplicates_without_losing_accuracy(documents, monkeypatch):
    rng, cell_counts = random.Random(16), []
    rows, labels = corpus(
        rng,
        1200,
        lambda: (
            ([rng.choice(list(SLURS))], True) if rng.random() < 0.15 else ([], False)
        ),
    )
    original = " ".join(f"copied{i}" for i in range(400))
    near_duplicates = [
        (doc_id, f"{original} {generate_text(rng, 3)}") for doc_id in range(2000, 2600)
    ]

    def fit_and_count(feature_sets, *args):
        cell_counts.append(len(feature_sets.features))
        return fit_machine(feature_sets, *args)

    monkeypatch.setattr(toxicity, "fit_machine", fit_and_count)
    train_labels = documents(
        labels[200:] + [(doc_id, 0) for doc_id, _ in near_duplicates], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(rows + near_duplicates), train_labels, max_cells=60_000
    )
    assert (
        cell_counts[0] < 66_000
        and accuracy(model, documents(rows), labels[:200]) > 0.99
    )


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    samples = [[], [2], [0, 3], [0, 1, 2, 4], []]
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(5, 3)))
    pair_sums = [
        sum(model.factors[a] @ model.factors[b] for a, b in combinations(features, 2))
        for features in samples
    ]
    expected = [
        0.3 + model.weights[features].sum() + pair_sum / max(len(features) - 1, 1)
        for features, pair_sum in zip(samples, pair_sums)
    ]
    feature_sets = FeatureSets(
        np.array(sum(samples, [])), np.cumsum([0, *map(len, samples)])
    )
    assert model.logits(feature_sets)[0] == pytest.approx(expected)


def test_model_trained_without_labels_predicts_non_toxic(documents):
    model = fit_toxicity(documents([]), documents([], LABELS_SCHEMA))
    assert documents([(1, "grobnik")]).select(model.score()).first()[
        0
    ] == pytest.approx(0.1, abs=0.01)
    assert model.drop_toxic(documents([])).collect() == []
