"""Generating, splitting, downsampling and transforming points."""

import math

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.features.assembly import Assembler
from fitloom.features.numeric import RBFFeatures, MinMaxScaler, PolynomialFeatures
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.vectors import affine
from fitloom.operators import sampling
from fitloom.operators.augment import perturbed_copies
from fitloom.operators.columns import explode_cases
from fitloom.plans.catalogue import job
from fitloom.plans.shapes.inputs import KEY, PLANE, read_moons, read_swiss_roll
from fitloom.sources.synthetic import dataset_columns
from fitloom.sources.tables import read_table


@job
def synthetic_datasets(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one reproducible row per point id for each of five synthetic datasets."""
    datasets = {
        kind: dataset_columns(kind, KEY, seed=seed)
        for kind in ("linear", "quadratic", "signal", "moons", "roll")
    }
    return explode_cases(
        read_table(spark, data_dir, "shape_points").select(KEY), "kind", datasets
    )


@job
def points_split_three_way(
    spark: SparkSession, data_dir: str, ratio: float = 0.2, seed=DEFAULT_SEED
) -> DataFrame:
    """Randomly split the points into training, validation and test sets of exact sizes."""
    points = read_table(spark, data_dir, "shape_points").select(KEY)
    sizes = sampling.split_sizes(points.count(), {"validation": ratio, "test": ratio})
    counts = {f"n_{name}": lit(sizes[name]).cast("long") for name in ("train", "test")}
    return sampling.split_random(points, KEY, sizes, seed).withColumns(counts)


@job
def points_thinning(spark: SparkSession, data_dir: str, cells: int = 20) -> DataFrame:
    """Downsample the two-moons dataset to one point per grid cell to avoid overplotting."""
    return sampling.downsample_points(
        read_moons(spark, data_dir, labelled=False), KEY, PLANE, cells
    )


@job
def point_perturbations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb each Swiss roll point along each axis in small steps, for sensitivity analysis."""
    copies = perturbed_copies(
        read_swiss_roll(spark, data_dir, spread=True),
        "features",
        [step / 10 for step in range(-5, 6)],
    )
    return copies.select(KEY, "dimension_no", "step_no", "delta", "perturbed")


@job
def moons_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polynomial, RBF, rotated and min-max scaled features so simple models can fit the two-moons dataset."""
    points = read_moons(spark, data_dir, labelled=False)
    sqrt_half = math.sqrt(0.5)
    stages = [
        PolynomialFeatures(columns=PLANE, degree=3),
        RBFFeatures(landmarks=[[-2.0, 0.0], [1.0, 0.0]], gamma=0.3),
        MinMaxScaler(columns=PLANE),
        Assembler(columns=PLANE, output="scaled"),
    ]
    rotated = affine(
        "features", [[sqrt_half, sqrt_half], [-sqrt_half, sqrt_half]]
    ).alias("rotated")
    transformed = Pipeline(stages=stages).fit(points).transform(points)
    return transformed.select(KEY, "scaled", "polynomial", "similarities", rotated)
