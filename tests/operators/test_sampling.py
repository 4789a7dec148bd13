import pytest
from pyspark.sql.functions import desc, expr

from fitloom.operators import sampling
from tests.comparing import rows

SAMPLERS = {
    "sample": lambda df, seed: sampling.sample_rows(df, "id", 20, seed),
    "stratified": lambda df, seed: sampling.split_stratified(
        df, "id", "label", seed=seed
    ),
    "subsets": lambda df, seed: sampling.Resampler(df, "id").draw(
        3, 9, replace=False, seed=seed
    ),
    "pairs": lambda df, seed: sampling.contrastive_pairs(df, "id", "label", seed=seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_samples_depend_on_seed_but_not_on_partitioning_or_row_order(spark, draw):
    df = spark.range(300).withColumn("label", expr("nullif(id % 4, 0)"))
    assert (
        rows(draw(df.orderBy(desc("id")).repartition(3), 1))
        == rows(draw(df, 1))
        != rows(draw(df, 2))
    )


@pytest.mark.parametrize(
    ("label", "n_pairs"), [("0", 0), ("id", 0), ("greatest(id, 1)", 8)]
)
def test_contrastive_pairs_require_positive_and_negative_candidates(
    spark, label, n_pairs
):
    pairs = sampling.contrastive_pairs(
        spark.range(9).selectExpr("id", f"{label} AS label"), "id", "label"
    ).collect()
    assert len(pairs) == n_pairs and all(
        {pair.left_id, pair.right_id} == {0, 1} for pair in pairs if pair.is_same
    )


def test_split_sizes_avoid_floating_point_error():
    assert sampling.split_sizes(100, {"test": 0.29}) == {"train": 71, "test": 29}
    assert sampling.fraction_to_count(15, 0.2, upwards=True) == 3


def test_resampler_handles_small_and_empty_inputs(spark):
    subsets_df = sampling.Resampler(spark.range(3), "id").draw(2, 100, replace=False)
    assert rows(subsets_df.select("set_no", "id")) == [
        (set_no, row_id) for set_no in range(2) for row_id in range(3)
    ]
    assert sampling.Resampler(spark.range(0), "id").draw(2, 5).count() == 0
