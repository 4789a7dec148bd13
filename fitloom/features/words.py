"""Email text extraction, word counting and sparse bag-of-words vectorisation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    struct,
    when,
)

from fitloom.functions.arrays import value_counts
from fitloom.functions.text import html_to_text, normalised_words
from fitloom.operators.corpus import Vocabulary, sum_capped_counts, with_stems
from fitloom.runtime.batches import apply_arrow_udf
from fitloom.runtime.frames import column
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.stages import Fitted, Learner, StageParam, Step
from fitloom.runtime.storage import pin, stash
from fitloom.sources.mail import select_body_part, parse_message


class MimeTextExtractor(Step):
    """Replaces a raw MIME message with its first plain-text part.

    Falls back to the last HTML part converted to text, then to an empty string.
    """

    content = StageParam("the column of raw messages", "content")
    output = StageParam("name of the new column", "text")

    def _transform(self, df):
        params = self.settings
        content_type = col("_part.type")
        body = col("_part.text")
        text = coalesce(
            html_to_text(when(content_type == "text/html", body)), body, lit("")
        )
        parsed_df = df.withColumn(
            "_part", select_body_part(parse_message(params.content)["parts"])
        )
        return parsed_df.withColumn(params.output, text).drop("_part", params.content)


class WordCounter(Step):
    """Replaces a text column with a map of word counts."""

    key = StageParam("the column that identifies a document")
    text = StageParam("the text column", "text")
    lower = StageParam("whether to lower-case the text", True)
    links = StageParam("whether links become the word URL", True)
    numbers = StageParam("whether numbers become the word NUMBER", True)
    strip_punctuation = StageParam("whether punctuation separates words", True)
    stem = StageParam("whether words that share a stem are counted together", True)
    output = StageParam("name of the new column", "word_counts")

    def _transform(self, df):
        params = self.settings
        words = normalised_words(
            params.text,
            params.lower,
            params.links,
            params.numbers,
            params.strip_punctuation,
        )
        counts_df = df.withColumn(
            params.output, map_from_entries(value_counts(words))
        ).drop(params.text)
        if not params.stem:
            return counts_df
        counts_df = stash(counts_df)
        key = column(params.key)
        # Repartition by document key so both aggregations and the join share one shuffle.
        stemmed_df = with_stems(
            counts_df.select(key, explode(column(params.output)).alias("word", "n"))
        ).repartition(key)
        stem_counts_df = stemmed_df.groupBy(key, "stem").agg(F.sum("n").alias("n"))
        stem_maps_df = stem_counts_df.groupBy(key).agg(
            map_from_entries(collect_list(struct("stem", "n"))).alias(params.output)
        )
        return counts_df.drop(params.output).join(stem_maps_df, params.key, "left")


class _VectoriserSettings:
    counts = StageParam("the column of maps from word to count", "word_counts")
    output = StageParam("name of the new column", "features")


class WordVectoriserModel(_VectoriserSettings, Fitted):
    """Replaces word counts with a sparse vector indexed by vocabulary; index 0 counts out-of-vocabulary words.

    Vectors are built row by row, without a shuffle.
    """

    words = StageParam("the vocabulary, best first")
    scores = StageParam("the words' capped counts in the training documents")

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.settings.words, self.settings.scores)

    def _transform(self, df):
        params = self.settings
        vocab = pa.array(params.words, pa.string())
        size = len(params.words) + 1

        def vectorise(words: pa.ListArray, counts: pa.ListArray) -> dict:
            word_indices = (
                pc.index_in(words.flatten(), vocab).fill_null(-1).to_numpy() + 1
            )
            flat_indices, inverse = np.unique(
                pc.list_parent_indices(words).to_numpy() * size + word_indices,
                return_inverse=True,
            )
            offsets = np.searchsorted(
                flat_indices, np.arange(len(words) + 1) * size
            ).astype(np.int32)
            array_fields = {
                "indices": flat_indices % size,
                "values": np.bincount(inverse, counts.flatten().to_numpy()),
            }
            scalar_fields = {
                "type": np.zeros(len(words), np.int8),
                "size": np.full(len(words), size),
            }
            return scalar_fields | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in array_fields.items()
            }

        vectors = apply_arrow_udf(
            vectorise,
            VectorUDT(),
            map_keys(column(params.counts)),
            map_values(column(params.counts)),
        )
        return df.withColumn(params.output, vectors).drop(params.counts)


class WordVectoriser(_VectoriserSettings, Learner):
    """Learns a vocabulary of the most frequent words, counting each at most ``cap`` times per document."""

    size = StageParam("the number of words to keep", 1000)
    cap = StageParam("the most that one document adds to a word's score", 10)

    def _totals(self, df: DataFrame, *group_cols: str) -> DataFrame:
        params = self.settings
        return sum_capped_counts(
            df.select(
                *map(column, group_cols),
                explode(column(params.counts)).alias("word", "n")
            ),
            params.cap,
            group_cols,
        )

    def _from_totals(self, totals_df: DataFrame) -> WordVectoriserModel:
        vocabulary = Vocabulary.fit(totals_df, self.settings.size)
        return self._fitted(
            WordVectoriserModel, words=vocabulary.words, scores=vocabulary.scores
        )

    def _fit(self, df):
        return self._from_totals(self._totals(df))

    def fit_without_each(
        self, df: DataFrame, folds: Sequence, fold_column: str = "fold"
    ) -> list[WordVectoriserModel]:
        """Fit one model per held-out fold in a single pass over the documents. A ``None`` fold uses all the data."""
        totals_df = pin(self._totals(df, fold_column))

        def fit_excluding_fold(fold) -> WordVectoriserModel:
            train_df = (
                totals_df
                if fold is None
                else totals_df.filter(column(fold_column) != fold)
            )
            return self._from_totals(
                train_df.groupBy("word").agg(F.sum("score").alias("score"))
            )

        return map_concurrently(df.sparkSession, fit_excluding_fold, folds)
