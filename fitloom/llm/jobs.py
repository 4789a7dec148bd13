"""Predefined jobs, most returning one row per document. Each takes a SparkSession and an input directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from fitloom.llm import expressions
from fitloom.llm.chat import expand_replies
from fitloom.llm.curriculum import assign_positions
from fitloom.llm.decontamination import contamination_report
from fitloom.llm.derivatives import write_derivatives
from fitloom.llm.simhash import near_duplicate_groups
from fitloom.llm.substrings import deduplicate_substrings
from fitloom.llm.suffix_tree import fit_suffix_tree
from fitloom.llm.syncmers import ClosedSyncmers
from fitloom.llm.token_counts import BytePairCounter
from fitloom.llm.toxicity import ToxicityModel, fit_toxicity
from fitloom.operators.ordering import position, scan
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.storage import pin, stash
from fitloom.sources.tables import read_table

BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 13
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
_LANGUAGE_FOLDS, _TOXICITY_FOLDS = 10, 5


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning only if it is too small for Spark to create a partition per core."""
    return read_table(spark, data_dir, name, spread=True, bytes_per_core=4 << 20)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the documents and the ``labels`` table, holding out a fifth of the ids."""
    return fit_toxicity(
        docs,
        read_table(spark, data_dir, "labels").filter(
            ~expressions.in_fold(_TOXICITY_FOLDS)
        ),
    )


def build_source_schedules(docs: DataFrame) -> DataFrame:
    """Build linear weight schedules that start equal for all sources and average to ``SOURCE_WEIGHTS``.

    Weights are assigned round-robin to the sources, ordered by name with nulls last.
    """
    sources = pin(docs.select(col("source").cast("string").alias("source")).distinct())
    sources = sources.withColumn("unnamed", col("source").isNull())
    indexed = scan(
        sources,
        {"place": position()},
        ["unnamed", "source"],
        max_group_rows=sources.count(),
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    )
    initial_weight = min(SOURCE_WEIGHTS)
    return indexed.select(
        "source",
        array(lit(initial_weight), 2 * weight - initial_weight).alias("schedule"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a probabilistic suffix tree and a unigram baseline, holding a tenth out of training."""
    docs = read_texts(spark, data_dir)
    held_out = expressions.in_fold(_LANGUAGE_FOLDS)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = BENCHMARK_WINDOW
) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and digest of the matched items."""
    report = contamination_report(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), window
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, volume=MIX_VOLUME, max_epochs=MAX_EPOCHS
) -> DataFrame:
    """Plan a curriculum over the sources and return the word count sampled per document, ordered by first use."""
    sizes = stash(
        read_texts(spark, data_dir).select(
            "doc_id", "source", expressions.word_count("text").alias("size")
        )
    )
    curriculum = assign_positions(
        sizes, build_source_schedules(sizes), volume=volume, max_epochs=max_epochs
    )
    report = curriculum.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a factorization machine, holding out a fifth of the labels."""
    docs = read_texts(spark, data_dir)
    held_out = expressions.in_fold(_TOXICITY_FOLDS)
    score = fit_toxicity_model(spark, docs, data_dir).score()
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = REPEAT_WINDOW
) -> DataFrame:
    """Remove passages that appear in an earlier document, and report word counts and a digest of the remaining text."""
    deduplicated = deduplicate_substrings(
        read_texts(spark, data_dir).select("doc_id", "text"), window
    )
    remaining_text = concat_ws(" ", expressions.words("text"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count the tokens of every document. The tokenizer defaults to byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    counter = BytePairCounter.from_file(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    n_bytes = octet_length(expressions.null_to_empty("text")).cast("long")
    counts = read_texts(spark, data_dir).select(
        "doc_id", n_bytes.alias("n_bytes"), counter.count().alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(
    spark: SparkSession, data_dir: str, k=ClosedSyncmers.k, s=ClosedSyncmers.s
) -> DataFrame:
    """Compute each document's closed-syncmer fingerprint, which can be matched later without the text."""
    return read_texts(spark, data_dir).select(
        "doc_id", ClosedSyncmers(k, s).fingerprint("text").alias("fingerprint")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each assistant turn in the conversations into a formatted training example with a loss mask."""
    return expand_replies(read_table(spark, data_dir, "conversations"))


def archive_derivatives(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write WAT and WET files for the WARC files in the input directory, and return their record counts."""
    return create_local_dataframe(
        spark,
        write_derivatives(spark, data_dir, output_dir).items(),
        "folder string, n_records bigint",
    )


JOBS = (
    language_model_scores,
    benchmark_contamination,
    source_mix,
    toxicity_scores,
    repeated_passages,
    document_token_counts,
    simhash_groups,
    document_fingerprints,
    chat_examples,
    archive_derivatives,
)
