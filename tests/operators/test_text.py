import numpy as np

from fitloom.functions.text import normalised_words, tokens, unescape
from fitloom.operators import corpus, stemming
from tests.brute_force import porter_stem
from tests.comparing import rows

# Words and stems from the examples in Porter's paper.
PUBLISHED_STEM_PAIRS = """
    caresses caress ponies poni feed feed agreed agre bled bled motoring motor sing sing hopping hop falling fall
    filing file happy happi sky sky generalizations gener oscillators oscil adoption adopt rate rate cease ceas
    roll roll
""".split()


def test_stemmer_matches_published_examples(frame):
    words = PUBLISHED_STEM_PAIRS[::2]
    stems = PUBLISHED_STEM_PAIRS[1::2]
    assert dict(
        stemming.with_stem(frame(zip(words), "word string"), "word").collect()
    ) == dict(zip(words, stems))


def test_stemmer_matches_reference_on_combined_suffixes(frame):
    rng = np.random.default_rng(0)
    suffixes = [
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVED_SUFFIXES,
        *stemming.FINAL_SUFFIXES,
        "y",
        "e",
        "ll",
        "at",
        *[""] * 30,
    ]
    word_parts = (list("aeyybtlsw"), suffixes, ["", "", "s", "ies", "ed", "eed", "ing"])
    words = {
        "".join(rng.choice(word_parts[0], rng.integers(7)))
        + "".join(map(rng.choice, word_parts[1:]))
        for _ in range(20_000)
    }
    words |= {"Running", "cafés", "is", "a1ing"}
    assert dict(
        stemming.with_stem(frame(zip(words), "word string"), "word").collect()
    ) == {w: porter_stem(w) for w in words}


def test_normalisation_steps_can_be_disabled(frame):
    df = frame([("Pay 3.14 at http://x.example!",)], "text string")
    raw_words = normalised_words(
        "text", lower=False, links=False, numbers=False, strip_punctuation=False
    )
    assert df.select(normalised_words("text"), raw_words).first() == (
        "pay NUMBER NUMBER at URL".split(),
        df.first().text.split(),
    )


def test_unescape_handles_very_long_numeric_entities(frame):
    df = frame(
        [("&#" + "9" * 5000 + ";",), ("&#" + "0" * 5000 + "65;",)], "text string"
    )
    assert rows(df.select(unescape("text"))) == [("A",), ("\ufffd",)]


def test_vocabulary_round_trip_with_unknown_tokens(spark, frame):
    df = frame([(" b\ta \n c b ",), (None,)], "text string")
    vocabulary = corpus.Vocabulary.fit(corpus.count_tokens(df, tokens("text")), 2)
    assert corpus.Vocabulary.fit(vocabulary.table(spark), 2) == vocabulary
    encoded_df = df.select(vocabulary.encode("text").alias("ids"))
    assert rows(encoded_df.select("ids", vocabulary.decode("ids"))) == [
        ([], ""),
        ([1, 2, 0, 1], "b a UNK b"),
    ]


def test_wide_window_skipgrams_sample_distinct_context_tokens(frame):
    documents_df = frame(
        [(1, list(range(400))), (2, [1, 2, 3, 4])], "id int, ids array<int>"
    )
    pairs = (
        corpus.skipgrams(documents_df, "id", "ids", window=2, n_skips=3)
        .toArrow()
        .to_pandas()
    )
    assert pairs.groupby(
        "token_position"
    ).context_offset.nunique().to_dict() == dict.fromkeys(range(2, 398), 3)
    assert (pairs.context_id == pairs.centre_id + pairs.context_offset).all()
    assert pairs.context_offset.value_counts().between(250, 345).all()


def test_embedding_sequences_preserve_token_order(frame):
    words_df = frame([("a", 1)], "word string, word_id int")
    vectors_df = frame([(0, [0.0]), (1, [5.0])], "word_id int, vector array<double>")
    sequences_df = corpus.EmbeddingTable(words_df, vectors_df, 1).sequences(
        frame([(7, "a z a")], "id int, text string"), "id", tokens("text")
    )
    assert rows(sequences_df) == [(7, [[5], [0], [5]])]
