"""Build a training mix from raw documents: ``python corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output and the directory containing ``labels`` and
``benchmark``. Every stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fitloom.llm import jobs
from fitloom.llm.curriculum import assign_positions, training_order
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.expressions import word_count
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.substrings import deduplicate_substrings
from fitloom.runtime.frames import column
from fitloom.runtime.session import build_session
from fitloom.runtime.storage import new_scratch_path, scratch_scope
from fitloom.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if there are no labels."""
    return jobs.fit_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents with every word removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    metadata = struct(*(column(name) for name in docs.columns if name != "text"))
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("row")), jobs.REPEAT_WINDOW
    )
    is_unchanged = col("n_removed") == 0
    updates = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    }
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.select(
        *(updates.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from ``benchmark``. Documents with null or empty text are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, in training order, with ``size``, ``epoch`` and ``position``.

    Null is treated as a distinct source. Documents with no words are excluded.
    """
    schedules = jobs.build_source_schedules(docs)
    size = word_count("text")
    return training_order(
        assign_positions(
            docs, schedules, size, jobs.MIX_VOLUME, jobs.MAX_EPOCHS, ["doc_id", "text"]
        )
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in shared scratch storage."""
    docs = jobs.read_texts(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "input_dir",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the training sequence")
    chosen = parser.parse_args()
    run(build_session(), chosen.input_dir).write.parquet(chosen.output_dir)
