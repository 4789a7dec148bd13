from pathlib import Path

import pandas as pd
import pytest


@pytest.mark.job("passenger_survival")
def test_predicts_survival_for_all_passengers(outcome, table, out):
    scored = outcome("passenger_id")
    passengers = table("passengers")
    assert scored[["passenger_id", "survived"]].equals(
        passengers[["passenger_id", "survived"]]
    )
    labelled = scored.dropna(subset="survived")
    for column in ("svm_predicted", "forest_predicted"):
        assert (
            scored[column].isin([0, 1]).all()
            and (labelled[column] == labelled.survived).mean() >= 0.7
        )
    assert len(pd.read_parquet(f"{out}/accuracy")) == 20
    exported = pd.concat(map(pd.read_csv, Path(out, "unlabelled_csv").glob("*.csv")))
    assert (
        sorted(exported.passenger_id)
        == passengers.passenger_id[passengers.survived.isna()].tolist()
    )


@pytest.mark.job("survival_pivot_margins")
def test_wide_survival_rates_match_pandas_pivot(outcome, run):
    expected = (
        outcome("age_bucket", "relatives")
        .pivot(index="age_bucket", columns="relatives")
        .survival_rate
    )
    wide_df = run("survival_pivot_margins", "age_bucket", wide=True).set_index(
        "age_bucket"
    )
    pd.testing.assert_frame_equal(wide_df, expected, check_names=False)
