"""Regression and classification metrics. Rows with a null label or prediction are ignored."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    sqrt,
    struct,
    try_subtract,
    when,
)

from fitloom.functions.numeric import is_finite, safe_divide
from fitloom.operators import ordering
from fitloom.operators.columns import explode_cases
from fitloom.runtime.frames import (
    ColumnOrName,
    collect_bounded,
    column,
    create_local_dataframe,
    names,
)
from fitloom.runtime.storage import pin

MAX_CLASSES = 1000


def mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(F.pow(try_subtract(column(prediction), column(label)), 2))


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mse(label, prediction))


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(column(prediction) - column(label)))


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of predictions that match the label."""
    return avg((column(label) == column(prediction)).cast("double"))


def in_top_k(label: ColumnOrName, scores: ColumnOrName, k: int) -> Column:
    """Check whether the zero-based label is among the top ``k`` classes by score; ties favour the lower class index."""
    label, label_score = column(label), column(scores)[column(label)]
    ranked_above = F.filter(
        column(scores),
        lambda x, i: (x > label_score) | ((x == label_score) & (i < label)),
    )
    return when(label_score.isNotNull(), size(ranked_above) < k)


def regression_report(
    df: DataFrame, label: str, prediction: str, by: str | Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse`` and ``mae`` per group."""
    metrics = [
        metric_fn(label, prediction).alias(metric_fn.__name__)
        for metric_fn in (mse, rmse, mae)
    ]
    return df.groupBy(*map(column, names(by))).agg(
        count(column(label) - column(prediction)).alias("n"), *metrics
    )


def class_labels(df: DataFrame, label: ColumnOrName) -> list:
    """Return the distinct non-null labels in ascending order."""
    labels = df.select(column(label).alias("label")).dropna().distinct()
    return sorted(row[0] for row in collect_bounded(labels, MAX_CLASSES, "classes"))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, classes: Sequence | None = None
) -> DataFrame:
    """Return one row per pair of ``actual`` and ``predicted`` classes with its count ``n``, including zero counts.

    ``n_actual`` is the total for the actual class. ``error_rate`` is ``n / n_actual``, set to 0 on the diagonal.
    """
    pairs = df.select(
        column(label).alias("actual"), column(prediction).alias("predicted")
    )
    classes = (
        class_labels(pairs, explode(array("actual", "predicted")))
        if classes is None
        else classes
    )
    dtype = pairs.schema["actual"].dataType.simpleString()
    grid = create_local_dataframe(
        df.sparkSession,
        product(classes, repeat=2),
        f"actual {dtype}, predicted {dtype}",
    )
    counts = pairs.groupBy("actual", "predicted").agg(count("*").alias("n"))
    cells = grid.join(counts, ["actual", "predicted"], "left").fillna(0, "n")
    cells = cells.withColumn("n_actual", F.sum("n").over(Window.partitionBy("actual")))
    return cells.withColumn(
        "error_rate", expr("try_divide(IF(actual = predicted, 0, n), n_actual)")
    )


def confusion_examples(
    df: DataFrame, key: str, label: str, prediction: str, pair: Sequence, n: int = 25
) -> DataFrame:
    """Return the first ``n`` rows by ``key`` from each of the four confusion matrix cells for a pair of classes."""
    pair_rows = df.filter(column(label).isin(*pair) & column(prediction).isin(*pair))
    return ordering.first_per_group(pair_rows, [label, prediction], key, n)


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision_rate": safe_divide(tp, tp + fp, 0.0),
        "recall_rate": safe_divide(tp, tp + fn, 0.0),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn, 0.0),
    }


def binary_report(
    df: DataFrame, cases: dict[str, tuple[ColumnOrName, ColumnOrName]]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each named boolean (label, prediction) pair.

    Case names appear in the ``scope`` column. Cases may be different models or the labels of a multi-label model.
    """
    pairs = {
        name: {
            "_is": column(label).cast("boolean"),
            "_said": column(prediction).cast("boolean"),
        }
        for name, (label, prediction) in cases.items()
    }
    cells = {
        "tp": "_is AND _said",
        "fp": "NOT _is AND _said",
        "fn": "_is AND NOT _said",
        "tn": "NOT _is AND NOT _said",
    }
    counts = explode_cases(df, "scope", pairs).groupBy("scope")
    counts = counts.agg(
        *(expr(f"count_if({condition}) AS {name}") for name, condition in cells.items())
    )
    return counts.withColumns(
        {
            "accuracy": expr("try_divide(tp + tn, tp + fp + fn + tn)"),
            **_precision_recall_f1(),
        }
    )


def with_macro_average(
    report: DataFrame, scores: Sequence[str] = ("precision_rate", "recall_rate", "f1")
) -> DataFrame:
    """Append a row with scope ``macro`` containing the unweighted mean of each score."""
    means = report.agg(
        lit("macro").alias("scope"), *(avg(score).alias(score) for score in scores)
    )
    return report.unionByName(means, allowMissingColumns=True)


def class_report(
    df: DataFrame,
    label: str,
    prediction: str,
    classes: Sequence,
    means: dict[str, Column] | None = None,
):
    """Compute per-class support, precision, recall and F1, plus ``micro`` and ``macro`` averages, in one pass.

    ``means`` specifies additional per-row scores to average within each class. Undefined values are 0.
    """
    means = means or {}
    actual = column(label)
    predicted = column(prediction)

    def pack_counts(
        class_label: Column, tp: Column, fp: Column, fn: Column, scores: dict
    ) -> Column:
        counts = [
            flag.cast("long").alias(name)
            for name, flag in (("tp", tp), ("fp", fp), ("fn", fn))
        ]
        sums = [scores.get(name, lit(0)).cast("double").alias(name) for name in means]
        return struct(class_label.cast("string").alias("scope"), *counts, *sums)

    false = lit(False)
    is_correct = actual == predicted
    is_error = actual != predicted
    contributions = df.filter(is_correct.isNotNull()).select(
        inline(
            array(
                pack_counts(actual, is_correct, false, is_error, means),
                pack_counts(predicted, false, is_error, false, {}),
            )
        )
    )
    totals = [F.sum(name).alias(name) for name in ("tp", "fp", "fn", *means)]
    scopes = create_local_dataframe(
        df.sparkSession,
        [(value,) for value in classes],
        df.select(actual.alias("scope")).schema,
    )
    scopes = scopes.withColumn("scope", col("scope").cast("string"))
    per_class = pin(
        scopes.join(
            contributions.groupBy("scope").agg(*totals), "scope", "left"
        ).fillna(0)
    )

    def compute_scores(counts: DataFrame) -> DataFrame:
        support = col("tp") + col("fn")
        scores = {
            **_precision_recall_f1(),
            **{name: safe_divide(name, support, 0.0) for name in means},
        }
        return counts.select(
            "scope",
            support.alias("support"),
            *(value.alias(name) for name, value in scores.items()),
        )

    report = compute_scores(per_class)
    micro = compute_scores(per_class.agg(lit("micro").alias("scope"), *totals))
    macro = report.agg(
        lit("macro"), F.sum("support"), *(avg(score) for score in report.columns[2:])
    )
    return report.union(micro).union(macro)


def threshold_curves(
    df: DataFrame, label: ColumnOrName, score: ColumnOrName
) -> DataFrame:
    """Compute exact precision-recall and ROC curves, with one row per distinct score used as an inclusive threshold.

    ``roc_auc`` is the same in every row. Rates that are undefined because a class is absent are null.
    """
    rows = df.select(
        column(label).cast("boolean").alias("is_positive"),
        column(score).cast("double").alias("threshold"),
    )
    counts = rows.filter(
        col("is_positive").isNotNull() & is_finite("threshold")
    ).groupBy("threshold")
    counts = pin(
        counts.agg(
            expr("count_if(is_positive) AS yes"),
            expr("count_if(NOT is_positive) AS no"),
        )
    )
    scans = {
        "tp": ordering.running_sum("yes"),
        "fp": ordering.running_sum("no"),
        "positives": ordering.group_sum("yes"),
        "negatives": ordering.group_sum("no"),
    }
    curve = pin(ordering.scan(counts, scans, ordering.desc("threshold")))
    roc_auc = curve.selectExpr(
        "sum(try_divide(no, negatives) * try_divide(tp - yes / 2, positives))"
    )
    return curve.selectExpr(
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision_rate",
        "try_divide(tp, positives) AS recall_rate",
        "try_divide(fp, negatives) AS false_positive_rate",
        "2 * tp / (tp + fp + positives) AS f1",
    ).withColumn("roc_auc", roc_auc.scalar())
