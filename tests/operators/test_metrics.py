import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from fitloom.operators import metrics
from tests.comparing import rows


def test_precision_recall_and_f1_match_known_values(spark):
    predictions_df = spark.range(4344 + 1307 + 1077).selectExpr(
        "id >= 1307 AS label", "id < 1307 + 4344 AS said"
    )
    report = metrics.binary_report(predictions_df, {"model": ("label", "said")}).first()
    assert (report.precision_rate, report.recall_rate, report.f1) == pytest.approx(
        (0.768714, 0.801328, 0.784682), abs=1e-6
    )


def test_roc_auc_matches_mllib_and_is_null_for_single_class(spark):
    scored_df = spark.range(2000).selectExpr(
        "double(sin(id) + cos(7 * id) > 0) AS label", "round(sin(id), 2) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert metrics.threshold_curves(
        scored_df, "label", "score"
    ).first().roc_auc == pytest.approx(expected)
    only_positives = metrics.threshold_curves(
        scored_df.filter("label = 1"), "label", "score"
    ).first()
    assert only_positives.roc_auc is None and only_positives.false_positive_rate is None


def test_confusion_matrix_infers_classes(frame):
    predictions_df = frame(
        [("a", "a"), ("a", "b"), (None, "a")], "label string, said string"
    )
    expected = [
        ("a", "a", 1, 2, 0.0),
        ("a", "b", 1, 2, 0.5),
        ("b", "a", 0, 0, None),
        ("b", "b", 0, 0, None),
    ]
    assert rows(metrics.confusion_matrix(predictions_df, "label", "said")) == expected
