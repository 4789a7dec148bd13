"""Exact search for each feature's best split threshold, over all midpoints between consecutive distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fitloom.functions.numeric import finite
from fitloom.operators import ordering
from fitloom.operators.columns import explode_cases
from fitloom.operators.metrics import class_labels
from fitloom.operators.reshape import stack
from fitloom.operators.summaries import centre
from fitloom.runtime.frames import column
from fitloom.runtime.storage import stash


def _find_lowest_cost_splits(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    sums: dict,
    costs: dict[str, str],
) -> DataFrame:
    """Return the lowest-cost split for each criterion and feature.

    ``costs`` holds SQL expressions over ``left_<name>`` and ``all_<name>``, where ``<name>`` is a key of ``sums`` or
    the row count ``n``.
    """
    labeled_df = df.filter(column(target).isNotNull()).select(
        column(target), *(finite(name).alias(name) for name in features)
    )
    sums = {"n": lit(1), **sums}
    value_stats = stack(labeled_df, target, features, "feature", "value").groupBy(
        "feature", "value"
    )
    value_stats = stash(
        value_stats.agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    )
    scans = {"next": ordering.next_value("value")}
    for name in sums:
        scans |= {
            f"left_{name}": ordering.running_sum(name),
            f"all_{name}": ordering.group_sum(name),
        }
    candidates_df = ordering.scan(value_stats, scans, "value", "feature").filter(
        "next IS NOT NULL"
    )
    scored_df = explode_cases(
        candidates_df,
        "criterion",
        {name: {"cost": expr(cost)} for name, cost in costs.items()},
    )
    best_split = expr(
        "min(struct(cost, (value + next) / 2 AS threshold, left_n AS n_left, all_n - left_n AS n_right))"
    )
    best_df = scored_df.groupBy("criterion", "feature").agg(best_split.alias("best"))
    return best_df.select(
        "criterion",
        "feature",
        "best.threshold",
        "best.cost",
        "best.n_left",
        "best.n_right",
    )


def best_regression_splits(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return the threshold that minimizes weighted target variance per feature. Ties go to the lowest threshold."""
    sums = {"sum": column(target), "squares": column(target) * column(target)}
    explained = (
        "pow(left_sum, 2) / left_n + pow(all_sum - left_sum, 2) / (all_n - left_n)"
    )
    costs = {"mse": f"greatest(all_squares - ({explained}), 0D) / all_n"}
    return _find_lowest_cost_splits(centre(df, [target]), features, target, sums, costs)


def best_class_splits(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the thresholds that minimize weighted ``gini`` impurity and ``entropy`` per feature.

    Ties go to the lowest threshold.
    """
    sums = {
        f"class{i}": (column(label) == value).cast("long")
        for i, value in enumerate(class_labels(df, label))
    }
    left_counts = [(f"left_{name}", "left_n") for name in sums]
    right_counts = [
        (f"(all_{name} - left_{name})", "(all_n - left_n)") for name in sums
    ]

    def build_cost_sql(term: str) -> str:
        side_costs = (
            " + ".join(["0D", *(term.format(k=k, n=n) for k, n in side)])
            for side in (left_counts, right_counts)
        )
        return "(({}) + ({})) / all_n".format(*side_costs)

    costs = {
        "gini": build_cost_sql("{k} * (1 - {k} / {n})"),
        "entropy": build_cost_sql("coalesce(-{k} * ln({k} / {n}), 0D)"),
    }
    return _find_lowest_cost_splits(df, features, label, sums, costs)
