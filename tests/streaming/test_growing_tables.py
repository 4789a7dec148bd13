import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans.districts.inputs import INPUTS, MEASURES, TARGET
from fitloom.plans.streams import models
from tests.brute_force import least_squares
from tests.comparing import assert_close, assert_same_table, to_matrix
from tests.jobs.made_up_tables import digit_images, districts


@pytest.mark.parametrize(
    ("job", "build"),
    [
        (models.update_house_value_fit, districts),
        (models.update_digit_components, digit_images),
    ],
)
def test_incremental_model_update_matches_full_refit(spark, tmp_path, job, build):
    table = build(np.random.default_rng(0))
    input_dir = tmp_path / f"{build.__name__}.parquet"
    input_dir.mkdir()
    for name, batch in (("first", table[:200]), ("second", table[200:])):
        pq.write_table(batch, input_dir / f"{name}.parquet")
        updated_df = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert updated_df.count() > 0
    assert_same_table(updated_df.toArrow(), job(spark, str(tmp_path)).toArrow())


def make_two_batch_stream(spark, table, input_dir):
    for name, batch in (("first", table[:200]), ("second", table[200:])):
        pq.write_table(batch, input_dir / f"{name}.parquet")
    schema = spark.read.parquet(str(input_dir)).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


def test_streaming_regression_matches_least_squares(spark, tmp_path):
    table = districts(np.random.default_rng(1))
    complete_rows = (
        table.to_pandas().replace([np.inf, -np.inf], np.nan).dropna(subset=MEASURES)
    )
    terms = models.fit_streaming_house_values(
        make_two_batch_stream(spark, table, tmp_path)
    ).collect()
    assert_close(
        [term.coefficient for term in terms],
        least_squares(complete_rows[INPUTS], complete_rows[TARGET]),
        1e-6,
    )


def test_streaming_pca_variances_match_svd(spark, tmp_path):
    table = digit_images(np.random.default_rng(1))
    pixels = to_matrix(table.to_pandas().query("usage_set == 'train'").pixels)
    variances = np.linalg.svd(pixels - pixels.mean(axis=0), compute_uv=False) ** 2 / (
        len(pixels) - 1
    )
    components = models.fit_streaming_pca(
        make_two_batch_stream(spark, table, tmp_path), components=20
    ).collect()
    assert_close([component.variance for component in components], variances[:20])
