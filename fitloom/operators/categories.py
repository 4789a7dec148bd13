"""Dictionary encoding for categorical columns. Mappings are stored as DataFrames to support any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from fitloom.functions.arrays import constant
from fitloom.operators import ordering
from fitloom.operators.joins import fits_broadcast, lookup
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.storage import pin

MISSING_CODE = -1


@dataclass(frozen=True)
class Categories:
    """Lookup table of distinct column values, stored as strings, with their frequencies and two integer encodings.

    ``sorted_code`` follows sort order, with numeric columns compared numerically. ``first_seen_code`` follows order
    of first appearance.
    """

    table: DataFrame
    types: dict[str, DataType]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], order_by: str) -> "Categories":
        """Build the dictionary for ``columns``. ``order_by`` is a unique column that defines the row order."""
        types = {name: df.schema[name].dataType for name in columns}

        def build_entry(name: str) -> Column:
            def cast_if_type(source_type: type, target_type: str) -> Column:
                return (
                    column(name) if isinstance(types[name], source_type) else lit(None)
                ).cast(target_type)

            return struct(
                lit(name).alias("column_name"),
                cast_if_type(IntegralType, "long").alias("_whole"),
                cast_if_type(FractionalType, "double").alias("_fractional"),
                column(name).cast("string").alias("category"),
            )

        sort_keys = ["_whole", "_fractional", "category"]
        unpivoted = df.select(
            column(order_by).alias("_seen"), inline(array(*map(build_entry, columns)))
        )
        grouped = unpivoted.filter("category IS NOT NULL").groupBy(
            "column_name", *sort_keys
        )
        counts = pin(grouped.agg(count("*").alias("n"), F.min("_seen").alias("_seen")))
        n_rows = counts.count()
        scan_specs = {
            "sorted_code": ordering.position(),
            "_total": ordering.group_sum("n"),
        }
        codes = pin(ordering.scan(counts, scan_specs, sort_keys, "column_name", n_rows))
        mode_code = min_by("sorted_code", struct(-col("n"), "sorted_code"))
        modes = codes.groupBy("column_name").agg(mode_code.alias("_mode"))
        codes = ordering.with_position(
            codes, "_seen", "column_name", "first_seen_code", n_rows
        )
        table = codes.join(broadcast(modes), "column_name").selectExpr(
            "column_name",
            "category",
            "n",
            "n / _total AS share",
            "sorted_code",
            "first_seen_code",
            "sorted_code = _mode AS is_mode",
        )
        return cls(pin(table), types)

    def _entries(self, name: str, code_col: str) -> DataFrame:
        entries = self.table.filter(col("column_name") == name)
        return entries.select(
            col("category").alias("_category"), col(code_col).alias("_code")
        )

    def encode(
        self, df: DataFrame, code_col: str = "sorted_code", strict: bool = True
    ) -> DataFrame:
        """Replace values with codes, using -1 for null. Unseen values raise if ``strict`` and map to -1 otherwise."""
        encoded = df
        can_broadcast = fits_broadcast(self.table)
        for name in self.types:
            encoded = encoded.withColumn("_category", column(name).cast("string"))
            unknown_error = raise_error(
                concat(lit(f"Unknown value of {name}: "), "_category")
            )
            fallback = when(
                lit(strict) & col("_category").isNotNull(), unknown_error
            ).otherwise(MISSING_CODE)
            encoded = lookup(
                encoded, self._entries(name, code_col), "_category", small=can_broadcast
            )
            encoded = encoded.withColumn(name, coalesce("_code", fallback)).drop(
                "_code"
            )
        return encoded.select(*map(column, df.columns))

    def decode(self, df: DataFrame, code_col: str = "sorted_code") -> DataFrame:
        """Replace codes with the original values, cast back to their original types."""
        decoded = df
        can_broadcast = fits_broadcast(self.table)
        for name, dtype in self.types.items():
            decoded = lookup(
                decoded.withColumn("_code", column(name)),
                self._entries(name, code_col),
                "_code",
                small=can_broadcast,
            )
            decoded = decoded.withColumn(name, col("_category").cast(dtype)).drop(
                "_category"
            )
        return decoded.select(*map(column, df.columns))


def labelled_code(code: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return a ``(code, label)`` struct so that labels sort in code order, or null if the code has no label."""
    label = get(constant(labels, "string"), column(code).cast("int"))
    return when(
        label.isNotNull(), struct(column(code).alias("code"), label.alias("label"))
    )
