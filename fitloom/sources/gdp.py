"""Parse tab-separated Latin-1 GDP per capita files from rows of ``file_name``, ``line_no`` and binary ``raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    decode,
    get,
    lit,
    max_by,
    replace,
    size,
    split,
    struct,
    when,
)

N_FIELDS = 7
COUNTRY_FIELD = 0
FIGURE_FIELD = 5
ESTIMATES_FIELD = 6
MISSING_MARKERS = ("", "n/a")


def _fields() -> Column:
    return split(decode("raw_line", "ISO-8859-1"), "\t", N_FIELDS + 1)


def check_headers(lines_df: DataFrame, year: str = "2015") -> DataFrame:
    """Report whether each file's header has the country and year columns in the expected positions."""
    matches_header = (get(_fields(), COUNTRY_FIELD) == "Country") & (
        get(_fields(), FIGURE_FIELD) == year
    )
    return lines_df.groupBy("file_name").agg(
        (count_if((col("line_no") == 1) & matches_header) > 0).alias("header_ok")
    )


def parse_gdp(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns, with a ``status`` of ``ok``, ``missing`` or ``malformed``."""
    records_df = lines_df.filter("line_no > 1 AND length(raw_line) > 0").withColumn(
        "_fields", _fields()
    )
    country, raw_gdp, estimates = (
        get("_fields", index)
        for index in (COUNTRY_FIELD, FIGURE_FIELD, ESTIMATES_FIELD)
    )
    cleaned_gdp = replace(raw_gdp, lit(","))
    status = (
        when(size("_fields") != N_FIELDS, "malformed")
        .when(cleaned_gdp.rlike(r"\A[0-9]++(\.[0-9]++)?\z"), "ok")
        .when(raw_gdp.isin(*MISSING_MARKERS), "missing")
        .otherwise("malformed")
    )
    is_well_formed = col("status") != "malformed"
    typed_cols = {
        "country": when(is_well_formed, country),
        "gdp_per_capita": when(col("status") == "ok", cleaned_gdp.try_cast("double")),
        "estimates_after": when(
            is_well_formed & estimates.rlike(r"\A[0-9]{4}\z"), estimates.try_cast("int")
        ),
    }
    return (
        records_df.withColumn("status", status).withColumns(typed_cols).drop("_fields")
    )


def get_latest_gdp(lines_df: DataFrame) -> DataFrame:
    """Return the last valid ``gdp_per_capita`` for each country, by file name and line number."""
    by_country = parse_gdp(lines_df).filter("status = 'ok'").groupBy("country")
    return by_country.agg(
        max_by("gdp_per_capita", struct("file_name", "line_no")).alias("gdp_per_capita")
    )
