import email
import email.policy
import html
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.comparing import assert_close, to_matrix


@pytest.fixture
def mails(table):
    files = table("mail_files")
    files = files[files.file_name.str.len() > 20].reset_index(drop=True)
    messages = [
        email.message_from_bytes(
            raw.replace(b"\r\n", b"\n"), policy=email.policy.default
        )
        for raw in files.raw_bytes
    ]
    return files, messages


@pytest.mark.job("page_plain_text")
def test_converts_html_to_plain_text(outcome, table):
    def html_to_text(markup: str) -> str:
        for pattern, replacement in (
            ("<head[^>]*>.*?</head>", ""),
            (r"<a\s[^>]*>", " HYPERLINK "),
            ("<[^>]*>", ""),
        ):
            markup = re.sub(
                pattern, replacement, markup, flags=re.IGNORECASE | re.DOTALL
            )
        return html.unescape(re.sub(r"\s*\n", "\n", markup))

    assert outcome("page_id").plain_text.tolist() == [
        page and html_to_text(page) for page in table("pages").html
    ]


@pytest.mark.job("document_stem_counts")
def test_stem_counts_match_reference_stemmer(outcome, table):
    expected = {}
    for row in table("documents").dropna(subset="text").itertuples():
        for word, n in Counter(
            "".join(c if c.isalpha() else " " for c in row.text.lower()).split()
        ).items():
            expected.setdefault((row.doc_id, brute_force.porter_stem(word)), []).append(
                n
            )
    counts = outcome("doc_id", "stem")
    assert list(counts.itertuples(index=False)) == [
        (*key, sum(word_counts), len(word_counts))
        for key, word_counts in sorted(expected.items())
    ]


@pytest.mark.job("word_vectors")
def test_word_vectors_cluster_by_language(outcome, table, out):
    documents = table("documents").dropna(subset="text")
    tokens = documents[["lang"]].assign(word=documents.text.str.findall(r"[^ \t-\r]+"))
    tokens = tokens.explode("word").dropna(subset="word")
    ranked = sorted(
        Counter(tokens.word).items(), key=lambda entry: (-entry[1], entry[0])
    )[:49_999]
    words = outcome("word_id")
    assert list(zip(words.word, words.n)) == ranked and words.word_id.tolist() == list(
        range(1, len(ranked) + 1)
    )
    vectors = to_matrix(words.vector)
    assert_close((vectors**2).sum(axis=1), 1)
    languages = (
        tokens.groupby(["word", "lang"])
        .size()
        .unstack()
        .idxmax(axis=1)[words.word[:1000]]
        .to_numpy()
    )
    similarities = vectors[:1000] @ vectors[:1000].T
    same_language = languages[:, None] == languages
    assert (
        similarities[np.triu(same_language, 1)].mean()
        > similarities[~same_language].mean()
    )
    neighbors = (
        pd.read_parquet(f"{out}/similar_words")
        .query("word_id == 1")
        .sort_values("rank_no")
    )
    assert (
        neighbors.similar_word.tolist()
        == words.word[np.argsort(-vectors @ vectors[0])[1:9]].tolist()
    )


@pytest.mark.job("mail_parse")
def test_mail_bodies_match_stdlib_parser(outcome, mails, out):
    def extract_body(message) -> tuple:
        parts_by_type = {
            content_type: [
                part
                for part in message.walk()
                if part.get_content_type() == content_type
            ]
            for content_type in ("text/plain", "text/html")
        }
        for part in parts_by_type["text/plain"][:1] or parts_by_type["text/html"][-1:]:
            try:
                text = part.get_content()
            except LookupError:
                text = part.get_payload(decode=True).decode("ascii", "replace")
            return part.get_content_type(), text.strip(" \t\n\v\f\r")
        return None, None

    parsed, (_, messages) = outcome("mail_id"), mails
    assert list(zip(parsed.body_type, parsed.body)) == [
        extract_body(message) for message in messages
    ]
    assert parsed.subject.tolist() == [
        message["subject"] and message["subject"].strip() for message in messages
    ]
    assert len(pd.read_parquet(f"{out}/headers")) == sum(map(len, messages))


@pytest.mark.job("mail_structure_counts")
def test_mime_structures_are_ranked_per_folder(outcome, mails):
    def format_structure(part) -> str:
        if part.is_multipart():
            return f"multipart({', '.join(map(format_structure, part.get_payload()))})"
        return part.get_content_type()

    files, messages = mails
    counts = sorted(
        Counter(zip(files.folder, map(format_structure, messages))).items(),
        key=lambda e: (e[0][0], -e[1], e[0][1]),
    )
    ranked = outcome("folder", "rank_no")
    assert list(zip(zip(ranked.folder, ranked.layout), ranked.n)) == counts
    assert (ranked.rank_no == ranked.groupby("folder").cumcount() + 1).all()


@pytest.mark.job("spam_filter")
def test_spam_filter_detects_spam_and_reloaded_model_matches(
    spark, outcome, data_dir, mails, out
):
    scored = outcome("mail_id")
    assert scored.is_test.tolist() == brute_force.is_test_id(mails[0].mail_id).tolist()
    test_df, (metrics,) = (
        scored[scored.is_test],
        pd.read_parquet(f"{out}/test_scores").itertuples(),
    )
    assert metrics.precision_rate == test_df.is_spam[test_df.predicted].mean() >= 0.7
    assert metrics.recall_rate == test_df.predicted[test_df.is_spam].mean() >= 0.7
    assert len(pd.read_parquet(f"{out}/fold_accuracy")) == 3
    raw_df = spark.read.parquet(f"{data_dir}/mail_files.parquet").select(
        "mail_id", "raw_bytes"
    )
    rescored = dict(
        PipelineModel.load(f"{out}/model")
        .transform(raw_df)
        .selectExpr("mail_id", "probabilities[1]")
        .collect()
    )
    assert_close(scored.mail_id.map(rescored), scored.probability)
