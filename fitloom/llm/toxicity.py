"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions that a linear model cannot express, such as an
insult combined with a mention of a group. Terms are lowercased words and their prefixes, which serve as
language-independent stems. Features are binary, so a single insult is not diluted by a long text.

Spark extracts terms from the labelled rows, tests each hash bucket (and pairs of frequent buckets) for association
with the label, and reduces the rows to the selected buckets. Only this bounded summary is collected for fitting.
Scoring requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    size,
    try_divide,
    xxhash64,
)

from fitloom.functions import draws
from fitloom.llm import blocks
from fitloom.llm.factorization import FactorizationMachine, FeatureSets, fit_machine
from fitloom.llm.screening import lookup_bucket_indices, select_informative_buckets
from fitloom.runtime.batches import apply_arrow_udf
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.noise import random_bits
from fitloom.runtime.storage import pin
from fitloom.sources.versioned import ModelStateStore

HASH_BITS = 31
STEM_LETTERS = (4, 6, 8)
_SEPARATORS = blocks.WHITE_SPACE + string.punctuation.encode()
_OTHER_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–— "
# Toxic and clean pseudocounts for a row with no terms. They keep the fit well defined with few or no labels.
_PRIOR_ROWS = (0.1, 0.9)


def _hash_terms(
    texts: pa.Array, known_buckets: np.ndarray | None = None
) -> FeatureSets:
    """Return each text's distinct term hash buckets, or their indices in the sorted ``known_buckets`` if given."""
    words = blocks.TokenisedTexts(texts, _SEPARATORS)
    vocab = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.large_string())), _OTHER_PUNCTUATION
    )
    stem_hashes = [
        random_bits(blocks.hash_strings(pc.utf8_slice_codeunits(vocab, 0, n)), n)
        for n in STEM_LETTERS
    ]
    buckets = (
        np.stack([blocks.hash_strings(vocab), *stem_hashes])
        >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)
    buckets[
        pc.utf8_length(vocab).to_numpy() < np.array([1, *STEM_LETTERS])[:, None]
    ] = -1
    terms = (
        buckets
        if known_buckets is None
        else lookup_bucket_indices(known_buckets, buckets)
    )[:, words.codes]
    row_term_keys = np.sort(
        (blocks.parent_indices(words.offsets) << HASH_BITS | terms)[terms >= 0]
    )
    rows, features = np.divmod(
        row_term_keys[blocks.run_offsets(row_term_keys)[:-1]], 1 << HASH_BITS
    )
    return FeatureSets(features, np.searchsorted(rows, np.arange(len(texts) + 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the sorted hash ``buckets`` selected as its features."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        ModelStateStore(spark, folder).save(
            0, vars(self.machine) | {"buckets": self.buckets}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        state = ModelStateStore(spark, folder).latest()
        return cls(state.pop("buckets"), FactorizationMachine(**state))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that each full text is toxic. Null or empty text scores as having no known terms."""
        return blocks.apply_blocks(
            lambda texts: pa.array(
                self.machine.probabilities(_hash_terms(texts, self.buckets))
            ),
            "double",
            text,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns. Scores depend only on each row's text."""
        return docs.filter(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 50_000,
    max_terms: int = 16_384,
    max_cells: int = 2_000_000,
    max_paired: int = 1024,
    n_factors: int = 8,
    l1: float = 0.5,
    l2: float = 2.0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined to the binary ``labels`` on ``doc_id``.

    Three limits bound the fit regardless of corpus size: a hash-based sample of ``max_rows`` labelled ids; the
    ``max_terms`` buckets most strongly associated with the label; and about ``max_cells`` occurrences of those buckets,
    enforced by downsampling the densest rows with inverse probability weighting. The ``max_paired`` most frequent terms
    are also screened for terms that are informative only in pairs, and all of those are kept in addition to the
    ``max_terms``. Set ``n_factors=0`` for a plain linear model.

    Rows with a null id or label are ignored. An id with conflicting labels is treated as toxic. Texts are deduplicated
    by terms and label so that duplicates cannot dominate the fit. With no labelled rows, every text scores 0.1.
    """
    label_df = labels.select(
        "doc_id", (column(label).cast("double") > 0).cast("int").alias("toxic")
    ).dropna()
    sample = (
        label_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )

    def extract_terms(texts: pa.Array) -> pa.Array:
        feature_sets = _hash_terms(texts)
        return blocks.to_list_array(
            feature_sets.features.astype(np.int32), feature_sets.offsets
        )

    labelled_df = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    terms = blocks.apply_blocks(extract_terms, "array<int>", "text")
    train_df = pin(labelled_df.select(terms.alias("terms"), "toxic").distinct())
    n_toxic, n_rows = (
        value or 0 for value in train_df.agg(F.sum("toxic"), count("*")).first()
    )
    buckets = select_informative_buckets(
        train_df, n_toxic, n_rows, max_terms, max_paired
    )

    def encode_terms(term_lists: pa.Array) -> pa.Array:
        indices = lookup_bucket_indices(buckets, blocks.from_lists(term_lists))
        offsets = blocks.sizes_to_offsets(indices >= 0)[
            blocks.sizes_to_offsets(blocks.list_sizes(term_lists))
        ]
        return blocks.to_list_array(indices[indices >= 0], offsets)

    encoded_df = pin(
        train_df.select(
            apply_arrow_udf(encode_terms, "array<int>", "terms").alias("features"),
            "toxic",
        )
    )
    keep_prob = least(
        try_divide(lit(max_cells / max(n_rows, 1)), size("features")), lit(1.0)
    )
    counts = encoded_df.groupBy("features").agg(
        F.sum("toxic") / keep_prob, F.sum(1 - col("toxic")) / keep_prob
    )
    counts = (
        counts.filter(draws.uniform("features", "thinning") < keep_prob)
        .orderBy("features")
        .toArrow()
    )
    feature_sets = FeatureSets(
        blocks.from_lists(counts[0]),
        blocks.sizes_to_offsets(np.append(blocks.list_sizes(counts[0]), 0)),
    )
    toxic_counts, clean_counts = (
        np.append(counts[1 + i].to_numpy(), prior)
        for i, prior in enumerate(_PRIOR_ROWS)
    )
    return ToxicityModel(
        buckets,
        fit_machine(
            feature_sets, toxic_counts, clean_counts, len(buckets), n_factors, l1, l2
        ),
    )
