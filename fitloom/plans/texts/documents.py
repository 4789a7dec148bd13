"""Word counts, token encoding and word embeddings for documents and web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col

from fitloom.functions import text
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.nearest import with_targets
from fitloom.models.word_vectors import learn_word_vectors
from fitloom.operators import corpus
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.ordering import with_position
from fitloom.plans.catalogue import job
from fitloom.plans.embeddings.vectors import WIDTH, read_vectors
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.storage import pin
from fitloom.sources.tables import read_table

KEY = "doc_id"
VOCABULARY_SIZE = 49_999


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _fit_token_vocabulary(documents: DataFrame, size: int) -> corpus.Vocabulary:
    return corpus.Vocabulary.fit(corpus.count_text_tokens(documents, "text"), size)


@job
def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each web page to plain text, marking links with the token HYPERLINK."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return pages.select("page_id", text.html_to_text("html").alias("plain_text"))


@job
def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words after normalising case, links, numbers and punctuation."""
    return corpus.word_counts(
        _read_documents(spark, data_dir), KEY, text.normalised_words("text")
    )


@job
def document_stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words by their Porter stem."""
    return corpus.merge_stems(
        corpus.word_counts(
            _read_documents(spark, data_dir), KEY, text.letter_words("text")
        ),
        KEY,
    )


@job
def document_count_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size=1000
) -> DataFrame:
    """Fit a vocabulary on capped word counts and encode each document as a sparse count vector in long format."""
    counts = document_word_counts(spark, data_dir)
    vocabulary = corpus.Vocabulary.fit(corpus.sum_capped_counts(counts), size)
    Outputs(spark, output_dir, "document_count_vectors").write(
        vocabulary=vocabulary.table(spark)
    )
    return vocabulary.count_slots(counts, KEY)


@job
def corpus_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size=VOCABULARY_SIZE,
) -> DataFrame:
    """Encode each document as frequency-ranked token ids, with 0 for out-of-vocabulary tokens, and decode it again."""
    documents = _read_documents(spark, data_dir)
    vocabulary = _fit_token_vocabulary(documents, size)
    Outputs(spark, output_dir, "corpus_token_ids").write(
        vocabulary=vocabulary.table(spark)
    )
    encoded = documents.select(KEY, vocabulary.encode("text").alias("token_ids"))
    n_unknown = F.size("token_ids") - F.size(array_remove("token_ids", 0))
    return encoded.withColumns(
        {"n_unknown": n_unknown, "decoded": vocabulary.decode("token_ids")}
    )


@job
def corpus_skipgrams(
    spark: SparkSession,
    data_dir: str,
    window: int = 1,
    n_skips: int = 2,
    size=VOCABULARY_SIZE,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Generate skip-gram training pairs by sampling context tokens from the window around each token."""
    documents = _read_documents(spark, data_dir)
    token_ids = _fit_token_vocabulary(documents, size).encode("text")
    return corpus.skipgrams(
        documents.select(KEY, token_ids.alias("ids")), KEY, "ids", window, n_skips, seed
    )


@job
def token_embedding_lookup(
    spark: SparkSession, data_dir: str, sequences: bool = False
) -> DataFrame:
    """Look up token embeddings and return each document's first, last and mean vector.

    Vectors are assigned in ``vec_id`` order by token frequency; the first is reserved for out-of-vocabulary tokens.
    With ``sequences``, return all of each document's vectors in token order instead.
    """
    documents = _read_documents(spark, data_dir)
    tokens = text.tokens("text")
    embeddings = read_vectors(spark, data_dir)
    size = embeddings.count()
    words, vectors = run_concurrently(
        spark,
        lambda: pin(
            corpus.rank_words(corpus.count_tokens(documents, tokens), size - 1)
        ),
        lambda: pin(
            with_position(embeddings, "vec_id", name="word_id", n_rows=size).select(
                "word_id", "vector"
            )
        ),
    )
    table = corpus.EmbeddingTable(words, vectors, WIDTH)
    return (
        table.sequences(documents, KEY, tokens)
        if sequences
        else table.summaries(documents, KEY, tokens)
    )


@job
def word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size=VOCABULARY_SIZE,
    n_frequent=100,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Train skip-gram word embeddings and write the eight nearest neighbours of each of the most frequent words."""
    documents = _read_documents(spark, data_dir)
    outputs = Outputs(spark, output_dir, "word_vectors")
    embeddings = learn_word_vectors(
        documents, "text", _fit_token_vocabulary(documents, size), seed=seed
    )
    words = outputs.keep("vectors", embeddings.withColumnRenamed("score", "n"))
    frequent_words = words.filter(col("word_id") <= n_frequent)
    neighbours = nearest_neighbours(
        frequent_words, words, "word_id", "vector", 8, "cosine", exclude_self=True
    )
    similar_words = with_targets(neighbours, words, "word_id", "word").selectExpr(
        "query_id AS word_id",
        "rank_no",
        "word AS similar_word",
        "1 - distance AS cosine",
    )
    outputs.write(
        similar_words=frequent_words.select("word_id", "word").join(
            similar_words, "word_id"
        )
    )
    return words
