import math
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from fitloom.llm import suffix_tree
from fitloom.llm.suffix_tree import SuffixTreeModel, fit_suffix_tree
from tests.llm.corpora import to_multiset, lower, words

END = ""


def events(text, depth):
    """Yield each token with all its contexts, shortest first. ``END`` also marks the start of the text."""
    tokens = [END, *words(lower(text)), END]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - n : pos]) for n in range(min(depth, pos) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, depth, min_divergence=0.01, discount=0.85):
        self.depth = depth
        self.discount = discount
        self.counts = defaultdict(Counter)
        for text in texts:
            for token, contexts in events(text, depth):
                for context in contexts:
                    self.counts[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        frequent_contexts = [c for c, total in self.totals.items() if c and total >= 2]
        gains = Counter()
        for context in sorted(frequent_contexts, key=len, reverse=True):
            for token, n in self.counts[context].items():
                ratio = self.chance(token, context, 1) / self.chance(
                    token, context[1:], 1
                )
                gains[context] += n * (math.log(ratio) - min_divergence)
            gains[context[1:]] += max(gains[context], 0)
        self.kept = {()} | {
            c for c in frequent_contexts if all(gains[c[n:]] > 0 for n in range(len(c)))
        }

    def chance(self, token, context, n_left_out=0):
        counts = self.counts[context]
        n = counts[token] - n_left_out
        if not context:
            return (n + 0.1) / (self.totals[()] + 0.1 * (len(counts) + 1))
        backoff_mass = (
            self.discount
            * (len(counts) - n_left_out * (n == 0))
            * self.chance(token, context[1:], n_left_out)
        )
        return (max(n - self.discount, 0) + backoff_mass) / (
            self.totals[context] - n_left_out
        )

    def score(self, text):
        steps = [
            (token, [c for c in contexts if c in self.kept][-1])
            for token, contexts in events(text, self.depth)
        ]
        return (
            len(steps),
            sum(token in self.counts[()] for token, _ in steps),
            sum(math.log10(self.chance(token, ())) for token, _ in steps),
            sum(math.log10(self.chance(token, state)) for token, state in steps),
        )


def sort_rows(rows):
    return sorted((str(row[0]), *row[1:]) for row in rows)


@pytest.mark.parametrize("tokens_per_shard", [suffix_tree.TOKENS_PER_SHARD, 1500])
def test_scores_match_reference(documents, odd_rows, monkeypatch, tokens_per_shard):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", tokens_per_shard)
    train_rows = [row for i, row in enumerate(odd_rows) if i % 5]
    model = fit_suffix_tree(documents(train_rows), max_depth=3, min_share=3e-4)
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3)
    assert model.train_tokens == reference.totals[()] and model.n_contexts == len(
        reference.kept
    )
    assert max(map(len, reference.kept)) > 1 and (model.sharding.parts.max() > 1) == (
        tokens_per_shard == 1500
    )
    expected_rows = sort_rows(
        (doc_id, *reference.score(text)) for doc_id, text in odd_rows
    )
    for actual, expected in zip(
        sort_rows(model.score(documents(odd_rows)).collect()),
        expected_rows,
        strict=True,
    ):
        tolerance = expected[1] * 2.0**-33
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], abs=tolerance
        )


@pytest.mark.parametrize("min_share", [0.05, 1])
def test_rare_contexts_are_used_regardless_of_min_share(
    spark, documents, tmp_path, min_share
):
    rng = random.Random(2)
    # Synthetic phrases whose last word is determined by a rare word one, two or four positions earlier.
    phrases = [f"key{n} {'and ' * gap}value{n}" for n, gap in enumerate([0, 1, 3] * 5)]
    texts = [
        " ".join([*rng.choices(["and", "or", "not"], k=40), phrase])
        for phrase in phrases * 3
    ]
    fit_suffix_tree(documents(list(enumerate(texts))), min_share=min_share).save(
        str(tmp_path)
    )
    model = SuffixTreeModel.load(spark, str(tmp_path))
    reference = ReferenceSuffixTree(texts, 4)
    eval_texts = [
        "key2 and and and value2",
        "key2 and and and value5",
        *phrases,
        *texts,
    ]
    scores = [
        row.score
        for row in model.score(documents(list(enumerate(eval_texts))))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[1] + 1
    assert scores == pytest.approx(
        [reference.score(text)[3] for text in eval_texts], abs=1e-8
    )
    assert model.n_contexts == len(reference.kept) > model.kept.sum()


def test_waves_reduce_shuffle_disk_usage_without_changing_scores(
    spark, documents, monkeypatch
):
    rng = random.Random(3)
    docs = documents(
        [
            (n, " ".join(f"w{rng.randrange(300)}" for _ in range(1000)))
            for n in range(300)
        ]
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_pin = suffix_tree.pin

    def list_shuffle_files() -> set:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def fit_and_score(n_waves: int) -> tuple:
        existing_files, sizes = list_shuffle_files(), []

        def record_shuffle_size(result):
            sizes.append(
                sum(
                    path.stat().st_size
                    for path in list_shuffle_files() - existing_files
                    if path.exists()
                )
            )
            return result

        monkeypatch.setattr(suffix_tree, "MAX_WAVES", n_waves)
        monkeypatch.setattr(
            suffix_tree, "pin", lambda df: record_shuffle_size(original_pin(df))
        )
        scores = fit_suffix_tree(docs, min_share=0.05).score(docs)
        return to_multiset(record_shuffle_size(scores.collect())), max(sizes)

    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 100_000)
    (single_wave_scores, single_wave_bytes), (multi_wave_scores, multi_wave_bytes) = (
        fit_and_score(1),
        fit_and_score(3),
    )
    assert (
        multi_wave_scores == single_wave_scores
        and multi_wave_bytes < 0.6 * single_wave_bytes
    )


def test_prunes_uninformative_contexts(documents):
    rng = random.Random(1)

    def sample_text():
        return " ".join(
            rng.choice(["red and apple", "blue and sky", "noise", "filler"])
            for _ in range(50)
        )

    model = fit_suffix_tree(documents([(n, sample_text()) for n in range(200)]))
    depths = Counter(model.smoothing.tree.depths[model.kept])
    assert depths[2] == 2 and not depths[3] and not depths[4]
    held_out = [(0, "red and apple blue and sky"), (1, "red and sky blue and apple")]
    likely, unlikely = model.score(documents(held_out)).orderBy("doc_id").collect()
    assert (
        likely.base_score == unlikely.base_score
        and likely.score > likely.base_score > unlikely.score
    )


def test_reloaded_model_scores_match_regardless_of_partitioning(
    spark, documents, odd_rows, tmp_path
):
    model = fit_suffix_tree(documents(odd_rows[:60]))
    model.save(str(tmp_path))
    reloaded_scores = SuffixTreeModel.load(spark, str(tmp_path)).score(
        documents(odd_rows).repartition(3)
    )
    assert to_multiset(reloaded_scores.collect()) == to_multiset(
        model.score(documents(odd_rows)).collect()
    )


def test_text_probabilities_sum_to_one(documents):
    train_texts = ["", "a", "a b", "b", "a b", "a b", "b b"] * 20
    model = fit_suffix_tree(documents(list(enumerate(train_texts))), max_depth=2)
    texts = [
        " ".join(tokens)
        for length in range(8)
        for tokens in product(["a", "b", "unknown"], repeat=length)
    ]
    scores = model.score(documents(list(enumerate(texts)))).collect()
    assert model.kept.sum() > 3 and sum(
        10**row.score for row in scores
    ) == pytest.approx(1, abs=1e-5)


def test_empty_tables(documents):
    model = fit_suffix_tree(documents([]))
    assert model.train_tokens == 0 and model.score(documents([])).count() == 0
    assert [tuple(row) for row in model.score(documents([(1, "a b")])).collect()] == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_wave_has_one_partition_per_shard(spark):
    sharding = suffix_tree._Sharding(np.ones(12, np.int32))
    wave_df = spark.range(1, 12, 3).selectExpr("INT(id) AS shard", "0 AS part")
    assert sharding.deal(wave_df, n_waves=3).rdd.glom().map(len).collect() == [
        1,
        1,
        1,
        1,
    ]


def test_extra_waves_do_not_add_corpus_scans(documents, monkeypatch):
    rng = random.Random(4)
    docs = documents(
        [(n, " ".join(f"w{rng.randrange(20)}" for _ in range(100))) for n in range(30)]
    )
    map_blocks = suffix_tree.blocks.map_blocks

    def fit_and_score(n_waves: int) -> tuple:
        calls = []
        monkeypatch.setattr(suffix_tree, "MAX_WAVES", n_waves)
        monkeypatch.setattr(
            suffix_tree.blocks,
            "map_blocks",
            lambda *args: calls.append(args) or map_blocks(*args),
        )
        return to_multiset(
            fit_suffix_tree(docs, min_share=0.05).score(docs).collect()
        ), len(calls)

    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 1500)
    assert fit_and_score(2) == fit_and_score(1)
