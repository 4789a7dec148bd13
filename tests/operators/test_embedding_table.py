import numpy as np
import pytest

from fitloom.functions.text import tokens
from fitloom.operators import corpus, joins, ordering
from tests.comparing import rows


def test_large_table_shuffles_vectors_per_block_not_per_token(frame, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(20, 16))
    token_ids = rng.integers(0, 25, (6, 300))
    vocab_df = frame(
        [(f"w{n}", n) for n in range(1, 20)], "word string, word_id bigint"
    )
    vectors_df = frame(enumerate(embeddings), "word_id bigint, vector array<double>")
    texts_df = frame(
        enumerate(" ".join(f"w{n}" for n in sequence) for sequence in token_ids),
        "id int, text string",
    ).coalesce(1)
    shuffled_dfs = []
    original_map_groups = corpus.map_groups
    monkeypatch.setattr(
        corpus,
        "map_groups",
        lambda df, *args: shuffled_dfs.append(df) or original_map_groups(df, *args),
    )
    actual = rows(
        corpus.EmbeddingTable(vocab_df, vectors_df, 16).summaries(
            texts_df, "id", tokens("text")
        )
    )
    for (_, n_tokens, *summary), vectors in zip(
        actual, embeddings[np.where(token_ids < 20, token_ids, 0)], strict=True
    ):
        assert n_tokens == 300 and np.allclose(
            summary, [vectors[0], vectors[-1], vectors.mean(axis=0)], rtol=0, atol=1e-12
        )
    assert (
        0
        < sum(df.filter("vector IS NOT NULL").count() for df in shuffled_dfs)
        < len(embeddings)
    )


@pytest.mark.parametrize(
    ("size", "n_sorted"), [(-1, 1), (2, 4), (4, 4), (5, 204), (999, 204)]
)
def test_rank_words_sorts_only_top_k_candidates(frame, monkeypatch, size, n_sorted):
    scores = {"the": 9, "c": 3, "a": 3, "b": 3} | {f"rare{n}": 1 for n in range(200)}
    sort_inputs = []
    original_with_position = ordering.with_position
    monkeypatch.setattr(
        ordering,
        "with_position",
        lambda df, *args, **kwargs: sort_inputs.append(df)
        or original_with_position(df, *args, **kwargs),
    )
    ranked_df = corpus.rank_words(
        frame(scores.items(), "word string, score bigint"), size
    )
    top_words = sorted(scores, key=lambda word: (-scores[word], word))[: max(size, 0)]
    assert dict(ranked_df.collect()) == {
        word: rank for rank, word in enumerate(top_words, start=1)
    }
    assert [df.count() for df in sort_inputs] == [n_sorted]
