"""Tests for the report jobs, run against the shared test tables."""

import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from fitloom.llm import jobs
from fitloom.llm.chat import INSTRUCTION_TEMPLATE
from fitloom.plans.catalogue import get_job_sql
from tests.comparing import assert_close, assert_same_table, run_sql
from tests.llm.corpora import to_multiset, words
from tests.llm.test_curriculum import reference_targets
from tests.llm.test_simhash import reference_components
from tests.llm.test_suffix_tree import ReferenceSuffixTree
from tests.llm.test_token_counts import tokenizer_file


@pytest.fixture(scope="module")
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.config.getoption('--tables') or 'sf0.01'}"


@pytest.fixture(scope="module")
def report(spark, folder):
    """Return a function that runs a job and joins its output to the documents, sorted by ``doc_id``."""
    docs = pd.read_parquet(f"{folder}/documents.parquet")

    def run_job(job) -> pd.DataFrame:
        rows = job(spark, folder).toArrow().to_pandas()
        assert len(rows) == len(docs)
        return docs.merge(rows, on="doc_id", validate="1:1").sort_values(
            "doc_id", ignore_index=True
        )

    return run_job


def in_fold(doc_ids: pd.Series, n_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % n_folds == 0 for doc_id in doc_ids]


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.repeated_passages])
def test_report_matches_reference_sql(spark, folder, job):
    assert_same_table(job(spark, folder).toArrow(), run_sql(get_job_sql(job), folder))


def test_language_model_beats_unigram_baseline_on_held_out_text(report):
    rows = report(jobs.language_model_scores)
    assert rows.held_out.tolist() == in_fold(rows.doc_id, 10)
    baseline = ReferenceSuffixTree(rows.text[~rows.held_out], depth=0)
    held_out = rows[rows.held_out]
    assert_close(
        rows[["n_tokens", "n_known", "base_score"]],
        [baseline.score(text)[:3] for text in rows.text],
    )
    assert (rows.train_tokens == baseline.totals[()]).all() and (
        held_out.score >= held_out.base_score
    ).mean() > 0.9
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.1


def test_detects_held_out_toxic_documents(report, folder):
    rows = report(jobs.toxicity_scores)
    assert (
        rows.held_out.tolist() == in_fold(rows.doc_id, 5)
        and (rows.predicted == (rows.score >= 0.5)).all()
    )
    held_out = (
        rows[rows.held_out]
        .merge(pd.read_parquet(f"{folder}/labels.parquet"))
        .dropna(subset="toxic")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert (
        positive_rate[1] >= 0.5
        and positive_rate[0] < 0.03
        and rows.score.between(0, 1).all()
    )


def test_source_mix_meets_per_source_targets(report):
    rows, sizes = report(jobs.source_mix), Counter()
    assert (
        rows["size"].tolist() == [len(words(text)) for text in rows.text]
        and (rows.taken <= 2 * rows["size"]).all()
    )
    for source, size in zip(rows.source, rows["size"]):
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * len(sizes))), 1.5 * sizes.total(), 2
    )
    assert_close(
        rows[["source_size", "target"]],
        [(sizes[source], targets[source]) for source in rows.source],
    )
    for _, group in rows.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2


def test_token_counts_match_tokenizer(report):
    rows = report(jobs.document_token_counts).fillna({"text": ""})
    encoded = Tokenizer.from_file(tokenizer_file()).encode_batch(
        rows.text.tolist(), add_special_tokens=False
    )
    expected = [
        [len(text.encode()), len(tokens), len(tokens) > 1024]
        for text, tokens in zip(rows.text, encoded)
    ]
    assert rows[["n_bytes", "n_tokens", "over_limit"]].to_numpy().tolist() == expected


def test_simhash_groups_match_all_pairs_reference(report):
    rows = report(jobs.simhash_groups)
    expected, _ = reference_components(list(zip(rows.doc_id, rows.text)))
    assert list(zip(rows.fingerprint, rows.component_id)) == [
        (f"{bits % 2**64:016x}", c) for _, bits, c in expected
    ]


def test_equal_texts_have_equal_fingerprints(report):
    rows = report(jobs.document_fingerprints).fillna({"text": ""})
    assert (rows.groupby("text").fingerprint.nunique() == 1).all()
    assert rows.fingerprint.nunique() > 0.95 * rows.text.nunique()


def test_each_assistant_reply_is_in_exactly_one_loss_span(spark, folder):
    turns = pd.read_parquet(f"{folder}/conversations.parquet").fillna({"text": ""})
    loss_text = substring(
        "text", col("loss_start") + 1, col("loss_stop") - col("loss_start")
    )
    targets_df = jobs.chat_examples(spark, folder).select(
        "conv_id", INSTRUCTION_TEMPLATE.unescape(loss_text)
    )
    assert to_multiset(targets_df.collect()) == to_multiset(
        turns.loc[turns.role == "assistant", ["conv_id", "text"]].to_numpy()
    )
