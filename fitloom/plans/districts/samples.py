"""Reproducible train/test splits, resampling and random draws for the districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions import draws
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import truncate_to_long
from fitloom.operators import sampling
from fitloom.plans.catalogue import job
from fitloom.plans.districts.inputs import KEY, income_category, read_districts
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import stash


@job
def district_split_by_id(
    spark: SparkSession, data_dir: str, test_ratio: float = 0.2
) -> DataFrame:
    """Assign two stable train/test splits, one by hashing the district id and one by hashing a location-based id."""
    location_id = truncate_to_long(col("longitude") * 1000 + col("latitude"))
    split_df = sampling.split_by_id(read_districts(spark, data_dir), KEY, test_ratio)
    location_df = split_df.select(KEY, "is_test", location_id.alias("location_id"))
    return sampling.split_by_id(
        location_df, "location_id", test_ratio, "is_test_by_location"
    )


@job
def district_split_stratified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_ratio: float = 0.2,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Create a train/test split stratified by income category and compare its sampling bias with a random split."""
    districts = read_districts(spark, data_dir).select(
        KEY, income_category().alias("income_cat")
    )
    split_df = stash(
        sampling.split_stratified(districts, KEY, "income_cat", test_ratio, seed)
    )
    sizes = sampling.split_sizes(districts.count(), {"test": test_ratio}, upwards=True)
    test_filters = {"stratified": col("is_test"), "random": col("set_name") == "test"}
    proportions = sampling.split_bias(
        sampling.split_random(split_df, KEY, sizes, seed), "income_cat", test_filters
    )
    Outputs(spark, output_dir, "district_split_stratified").write(
        category_shares=proportions
    )
    return split_df


@job
def district_resamples(
    spark: SparkSession,
    data_dir: str,
    n_bootstraps=15,
    n_subsets=1000,
    subset_size=100,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Draw full-size bootstrap samples and many small subsets without replacement, for training ensembles."""
    resampler = sampling.Resampler(read_districts(spark, data_dir).select(KEY), KEY)
    bootstraps = resampler.draw(n_bootstraps, seed=seed)
    subsets = resampler.draw(n_subsets, subset_size, replace=False, seed=seed)
    samples = bootstraps.withColumn("kind", lit("bootstrap")).unionByName(
        subsets.withColumn("kind", lit("subset"))
    )
    return samples.selectExpr(
        "kind AS sample_kind", "set_no", "draw_no", KEY, "set_size"
    )


@job
def epoch_minibatches(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    epochs: int = 3,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the districts for each epoch and split them into mini-batches."""
    batches = sampling.minibatches(
        read_districts(spark, data_dir).select(KEY), KEY, size, epochs, seed
    )
    return batches.select(
        "epoch", KEY, "shuffle_position", "batch_no", "batch_size", "n_batches"
    )


@job
def keyed_random_draws(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate six independent random values per district, determined only by the seed and district id."""
    return read_districts(spark, data_dir).select(
        KEY,
        draws.uniform(KEY, "uniform", seed).alias("uniform_draw"),
        draws.normal(KEY, "normal", seed).alias("normal_draw"),
        draws.integer(KEY, "integer", 1, 200, seed).cast("int").alias("integer_draw"),
        draws.geometric(KEY, "geometric", 0.5, seed)
        .cast("int")
        .alias("geometric_draw"),
        draws.exponential(KEY, "exponential", seed).alias("exponential_draw"),
        draws.log_uniform(KEY, "log uniform", 20, 200_000, seed).alias(
            "log_uniform_draw"
        ),
    )
