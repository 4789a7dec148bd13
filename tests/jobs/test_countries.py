import pandas as pd
import pytest

from fitloom.operators.columns import flatten_structs
from fitloom.plans.countries.wellbeing import read_indicators_by_sex
from tests.comparing import assert_close, rows


@pytest.mark.job("wellbeing_aligned_gap")
def test_struct_columns_match_aligned_values(spark, outcome, data_dir):
    aligned = outcome("country", "indicator_code").query("indicator_code == 'LIFE_SAT'")
    flattened_df = flatten_structs(read_indicators_by_sex(spark, data_dir)).select(
        "country", "men_life_sat", "women_life_sat"
    )
    assert_close([row[1:] for row in rows(flattened_df)], aligned[["men", "women"]])


@pytest.mark.job("wellbeing_pivot")
def test_pivot_quarantines_conflicts_and_rejects_unknown_countries(outcome, run, out):
    quarantined = pd.read_parquet(f"{out}/conflicting_rows")
    assert (
        quarantined.groupby(["country", "indicator_code"]).ngroups
        == outcome("country").n_conflicts.sum()
        > 0
    )
    with pytest.raises(KeyError, match="Nowhere"):
        run("wellbeing_pivot", "country", countries=["Nowhere"])


@pytest.mark.job("gdp_ingest")
def test_gdp_ingest_routes_every_line_to_parsed_or_malformed_output(outcome, out):
    is_malformed = outcome("file_name", "line_no").status == "malformed"
    assert len(pd.read_parquet(f"{out}/malformed_lines")) == is_malformed.sum()
    assert len(pd.read_parquet(f"{out}/gdp")) == (~is_malformed).sum()
    assert pd.read_parquet(f"{out}/header_checks").header_ok.all()
