"""Jobs for ingesting a raw email corpus and training a spam classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    md5,
    posexplode,
    regexp_extract,
)

from fitloom.features.assembly import ShapeObserver
from fitloom.features.words import MimeTextExtractor, WordCounter, WordVectoriser
from fitloom.models.base import class_probability
from fitloom.models.logistic import LogisticRegression
from fitloom.operators import metrics, ordering
from fitloom.operators.joins import concat, lookup
from fitloom.operators.sampling import assign_folds, split_by_id
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.storage import pin, stash
from fitloom.sources.archives import read_archives
from fitloom.sources.files import label_by_folder, read_labelled_files
from fitloom.sources.mail import select_body_part, parse_message
from fitloom.sources.tables import read_table

KEY = "mail_id"
# Files with shorter names are corpus index files, not emails.
MIN_NAME_LENGTH = 21


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "mail_files", spread=True).filter(
        length("file_name") >= MIN_NAME_LENGTH
    )
    return files_df.withColumn("is_spam", col("folder") == "spam")


@job
def unpack_mail_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives under ``data_dir`` into a table of messages labelled by folder and return their checksums."""
    members_df = label_by_folder(
        read_archives(spark, data_dir), "member", MIN_NAME_LENGTH
    )
    archive_format = regexp_extract(
        "archive", r"\.(tar\.gz|tar\.bz2|[a-z]+)\z", 1
    ).alias("archive_format")
    messages_df = members_df.select(
        archive_format,
        "folder",
        "file_name",
        expr("folder <=> 'spam' AS is_spam"),
        "content",
    )
    stored_df = Outputs(spark, output_dir, "unpack_mail_archives").keep(
        "messages", messages_df
    )
    checksum_columns = {
        "n_bytes": length("content").cast("long"),
        "content_md5": md5("content"),
    }
    return stored_df.withColumns(checksum_columns).drop("content")


@job
def load_mail_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``ham`` and ``spam`` folders under ``data_dir`` into a table and return each file's metadata and position.

    The ``shapes`` output reports row and column counts before and after filtering out the index files.
    """
    outputs = Outputs(spark, output_dir, "mail_folders")
    observers = {"all_files": ShapeObserver(), "messages": ShapeObserver()}
    files_df = observers["all_files"].transform(read_labelled_files(spark, data_dir))
    messages_df = observers["messages"].transform(
        files_df.filter(length("file_name") >= MIN_NAME_LENGTH)
    )
    metadata_columns = {
        "label": expr("CASE folder WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END"),
        "n_bytes": length("content").cast("long"),
        "content_md5": md5("content"),
    }
    stored_df = outputs.keep(
        "messages", messages_df.withColumns(metadata_columns)
    ).drop("content")
    shapes = [(step, *observer.shape()) for step, observer in observers.items()]
    outputs.write(
        shapes=create_local_dataframe(
            spark, shapes, "step string, n_rows bigint, n_columns int"
        )
    )
    ordered_df = ordering.with_position(
        stored_df, ["label", "file_name"], name="corpus_position"
    )
    return ordered_df.select(
        "folder", "file_name", "label", "corpus_position", "n_bytes", "content_md5"
    )


@job
def mail_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each message's subject and preferred text part, and write its headers as name-value rows."""
    parsed_df = _read_messages(spark, data_dir).select(
        KEY, "is_spam", parse_message("raw_bytes").alias("message")
    )
    parsed_df = stash(
        parsed_df.select(KEY, "is_spam", "message.*")
        .withColumn("body", select_body_part("parts"))
        .drop("parts")
    )
    exploded_df = parsed_df.select(
        KEY, posexplode("headers").alias("header_no", "header")
    )
    headers_df = exploded_df.select(KEY, "header_no", "header.*")
    parse_errors_df = parsed_df.select(KEY, "error").dropna()
    Outputs(spark, output_dir, "mail_parse").write(
        headers=headers_df, unreadable=parse_errors_df
    )
    return parsed_df.selectExpr(
        KEY, "is_spam", "subject", "body.type AS body_type", "body.text AS body"
    )


@job
def mail_structure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank nested MIME structures by frequency, separately for spam and ham."""
    layouts_df = _read_messages(spark, data_dir).select(
        "folder", parse_message("raw_bytes")["layout"].alias("layout")
    )
    counts_df = pin(layouts_df.groupBy("folder", "layout").agg(count("*").alias("n")))
    ranked_df = ordering.with_position(
        counts_df, [ordering.desc("n"), "layout"], "folder"
    )
    return ranked_df.selectExpr("folder", "layout", "n", "int(position + 1) AS rank_no")


@job
def spam_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Train a logistic regression spam classifier on stemmed word counts and report accuracy, precision and recall.

    The saved ``model`` can score any DataFrame with ``mail_id`` and ``raw_bytes`` columns.
    """
    preprocessing_stages = [
        MimeTextExtractor(content="raw_bytes"),
        WordCounter(key=KEY),
    ]
    messages_df = stash(
        PipelineModel(preprocessing_stages).transform(
            split_by_id(_read_messages(spark, data_dir), KEY)
        )
    )
    train_df = messages_df.filter("NOT is_test")
    folds_df = pin(
        assign_folds(train_df.select(KEY, "is_spam"), KEY, folds, "is_spam").drop(
            "is_spam"
        )
    )
    train_df, holdout_folds = lookup(train_df, folds_df, KEY), [None, *range(folds)]
    vectorisers = dict(
        zip(holdout_folds, WordVectoriser().fit_without_each(train_df, holdout_folds))
    )
    classifier = LogisticRegression(
        label="is_spam", key=KEY, prediction="predicted", tolerance=1e-4
    )

    def fit_excluding_fold(fold: int | None) -> PipelineModel:
        return Pipeline(stages=[vectorisers[fold], classifier]).fit(
            train_df.filter(~col("fold").eqNullSafe(fold))
        )

    final_model, *fold_models = map_concurrently(
        spark, fit_excluding_fold, holdout_folds
    )
    out_of_fold_df = concat(
        [
            model.transform(train_df.filter(col("fold") == fold))
            for fold, model in enumerate(fold_models)
        ]
    )
    scored_df = final_model.transform(messages_df).withColumn(
        "probability", class_probability(final_model.stages[-1], True)
    )
    scored_df = pin(
        scored_df.select(
            KEY,
            "is_spam",
            "is_test",
            "probability",
            (col("probability") > 0.5).alias("predicted"),
        )
    )
    Outputs(spark, output_dir, "spam_filter").write(
        model=PipelineModel(preprocessing_stages + final_model.stages),
        vocabulary=final_model.stages[0].vocabulary.table(spark),
        fold_accuracy=out_of_fold_df.groupBy("fold").agg(
            metrics.accuracy("is_spam", "predicted").alias("accuracy")
        ),
        test_scores=metrics.binary_report(
            scored_df.filter("is_test"), {"test": ("is_spam", "predicted")}
        ),
    )
    return scored_df
