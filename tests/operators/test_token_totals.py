from fitloom.functions.text import tokens
from fitloom.operators import corpus
from fitloom.plans.texts import documents


def test_batched_token_counts_match_row_based_counts(frame):
    # Synthetic texts; the last two deliberately contain invalid UTF-8.
    texts = [
        None,
        b"",
        b" \t",
        b"a A a.",
        b" a\x0b\x0cb\r\n",
        "x y é\x1c".encode(),
        b"a \xff",
        b"\xfe",
    ]
    docs_df = frame([(text,) for text in texts * 3], "raw binary").selectExpr(
        "STRING(raw) AS text"
    )
    token_counts = dict(corpus.count_text_tokens(docs_df, "text").collect())
    assert token_counts == dict(corpus.count_tokens(docs_df, tokens("text")).collect())
    assert token_counts["a"] == 9 and token_counts["�"] == 6
    assert corpus.count_text_tokens(docs_df.filter("text IS NULL"), "text").count() == 0


def test_vocabulary_fit_does_not_explode_tokens(frame, monkeypatch, capsys):
    original_fit = corpus.Vocabulary.fit
    monkeypatch.setattr(
        corpus.Vocabulary,
        "fit",
        lambda counts_df, size: counts_df.explain() or original_fit(counts_df, size),
    )
    vocabulary = documents._fit_token_vocabulary(
        frame([("b a b",), ("c b a",)], "text string"), 2
    )
    plan = capsys.readouterr().out
    assert vocabulary == corpus.Vocabulary(["b", "a"], [3, 2])
    assert "Aggregate" in plan and "explode" not in plan
