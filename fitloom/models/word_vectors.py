"""Skip-gram word vectors, fitted by MLlib."""

import math

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.vectors import normalise
from fitloom.operators.corpus import Vocabulary
from fitloom.runtime.frames import ColumnOrName, cached

# Each partition trains and returns its own copy of the model, so the partition count scales with the square root of
# the token count. It is independent of cluster size, which keeps the vectors reproducible across clusters.
_MAX_SINGLE_PARTITION_TOKENS = 60_000
_MAX_SENTENCE_LENGTH = 2**31 - 1


def learn_word_vectors(
    documents: DataFrame,
    text: ColumnOrName,
    vocabulary: Vocabulary,
    width=150,
    window=1,
    epochs=1,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Train a skip-gram model and return the vocabulary table with a unit-length ``vector`` per word.

    Out-of-vocabulary words map to a single unknown token, since dropping them would create false context pairs.
    """
    spark = documents.sparkSession
    vocabulary_df = vocabulary.table(spark)
    if not vocabulary.words:
        return vocabulary_df.withColumn("vector", lit(None).cast("array<double>"))
    n_partitions = max(
        2, math.isqrt(sum(vocabulary.scores) // _MAX_SINGLE_PARTITION_TOKENS)
    )
    word2vec = Word2Vec(
        inputCol="ids",
        vectorSize=width,
        windowSize=window,
        maxIter=epochs,
        minCount=1,
        maxSentenceLength=_MAX_SENTENCE_LENGTH,
        numPartitions=n_partitions,
        seed=seed,
    )
    partitioned = documents.select(vocabulary.encode(text).alias("ids")).repartition(
        n_partitions, "ids"
    )
    with cached(partitioned.sortWithinPartitions(xxhash64("ids"))) as encoded:
        raw_vectors = word2vec.fit(
            encoded.select(col("ids").cast("array<string>"))
        ).getVectors()
    vectors = raw_vectors.select(
        col("word").cast("int").alias("word_id"),
        vector_to_array("vector").alias("vector"),
    )
    return vocabulary_df.join(vectors, "word_id").withColumn(
        "vector", normalise("vector")
    )
