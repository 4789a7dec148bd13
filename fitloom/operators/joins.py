"""Join utilities: skew-resistant lookups, merges, key alignment, Cartesian products and unions."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fitloom.operators.ordering import integer_divide, with_position
from fitloom.runtime.frames import column, names, quoted
from fitloom.runtime.session import get_parallelism
from fitloom.runtime.storage import pin, ensure_materialized

BROADCAST_BYTES = 64 << 20
HOT_KEY_SHARE = 0.001


def _cell_bytes(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * greatest(size({name}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"8 + 4L * coalesce(octet_length(to_json({name})), 0)"
    return "8"


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = " + ".join(["16L", *map(_cell_bytes, table.schema)])
    return (
        table.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
        <= BROADCAST_BYTES
    )


def salted_join(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys of ``facts`` to spread them across tasks.

    Detecting hot keys requires an extra pass, so ``facts`` is materialized first unless it is a plain scan.
    """
    facts, on = ensure_materialized(facts), names(on)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({quoted(name)} AS STRING)' for name in on)})"
    )
    hot_keys = (
        facts.selectExpr(f"{key_hash} AS key")
        .stat.freqItems(["key"], HOT_KEY_SHARE)
        .collect()[0][0]
    )
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys or [0])
    n_salts = expr(
        f"IF({key_hash} IN ({hot_keys_sql}), {get_parallelism(facts.sparkSession)}, 1)"
    )
    hashable_cols = [
        column(field.name)
        for field in facts.schema
        if "map<" not in field.dataType.simpleString()
    ]
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*hashable_cols), n_salts))
    replicated_table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how="left",
    small: bool | None = None,
):
    """Join ``facts``, whose keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    Uses a broadcast join if the table is small enough, and a salted join otherwise. The table is read twice, so
    ``pin`` it if it is expensive to compute. Pass ``small`` to reuse an earlier ``fits_broadcast`` result.
    """
    if fits_broadcast(table) if small is None else small:
        return facts.join(broadcast(table), names(on), how)
    # Force a sort-merge join: Spark relies on file size and would broadcast a table of long, well-compressed arrays.
    return salted_join(facts, table.hint("merge"), on, how)


def merge(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    right_on: str | Sequence[str] | None = None,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
    match_nulls: bool = True,
    many_to_one: bool = False,
) -> DataFrame:
    """Join two DataFrames; ``how`` is ``inner``, ``left``, ``right`` or ``outer``.

    Join keys with the same name on both sides become one column; other overlapping columns get ``suffixes``.
    ``indicator`` names a column holding ``both``, ``left_only`` or ``right_only``. ``many_to_one`` handles key skew on
    the left. Unmatched right rows come from an anti join, because Spark cannot split a skewed full outer join.
    """
    if how not in ("inner", "left", "right", "outer"):
        raise ValueError(f"Unknown kind of merge: {how!r}")
    left_keys = names(on)
    right_keys = names(right_on or on)
    shared_keys = {a for a, b in zip(left_keys, right_keys, strict=True) if a == b}
    overlap = (set(left.columns) & set(right.columns)) - shared_keys
    keys = [f"_key{i}" for i in range(len(left_keys))]

    def prepare_join_side(
        df: DataFrame, key_names: list[str], suffix: str
    ) -> DataFrame:
        values = [
            struct(column(name).alias("key")) if match_nulls else column(name)
            for name in key_names
        ]
        return df.withColumns(dict(zip(keys, values))).withColumnsRenamed(
            {name: name + suffix for name in overlap}
        )

    left = prepare_join_side(left, left_keys, suffixes[0])
    right = prepare_join_side(right, right_keys, suffixes[1])
    tagged_right = right.drop(*shared_keys).withColumn("_side", lit("both"))
    join_fn = lookup if many_to_one else DataFrame.join
    merged = join_fn(
        left, tagged_right, keys, "left" if how in ("left", "outer") else "inner"
    )
    merged = merged.withColumn("_side", coalesce("_side", lit("left_only")))
    if how in ("right", "outer"):
        unmatched = anti_join(right, left, keys).withColumn("_side", lit("right_only"))
        merged = merged.unionByName(unmatched, allowMissingColumns=True)
    return (
        merged.drop(*keys)
        .withColumnRenamed("_side", indicator or "_side")
        .drop("_side")
    )


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that have a matching key in ``keys``."""
    return df.join(
        keys.select(*map(column, names(on))).distinct(), names(on), "left_semi"
    )


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that have no matching key in ``keys``."""
    return df.join(
        keys.select(*map(column, names(on))).distinct(), names(on), "left_anti"
    )


def upsert(df: DataFrame, rows: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Upsert ``rows`` into ``df``, replacing matching rows and inserting new ones. Key matching is null-safe."""
    key = struct(*map(column, names(on))).alias("_key")
    return (
        anti_join(df.withColumn("_key", key), rows.select(key), "_key")
        .drop("_key")
        .unionByName(rows)
    )


def key_difference(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], other_on=None
) -> DataFrame:
    """Return the distinct keys of ``df`` that are missing from ``other``."""
    distinct_keys = df.select(*map(column, names(on))).distinct()
    return distinct_keys.subtract(
        other.select(*map(column, names(other_on or on))).distinct()
    )


def reindex(
    df: DataFrame, keys: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Reindex ``df`` to ``keys`` and ``columns``, filling missing rows and columns with null and dropping extras."""
    reindexed = keys.join(df, keys.columns, "left")
    if columns is None:
        return reindexed
    values = [
        column(name) if name in df.columns else lit(None).cast("double").alias(name)
        for name in columns
    ]
    return reindexed.select(*map(column, keys.columns), *values)


def side_by_side(tables: dict[str, DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Full outer join ``tables``, packing each table's values into a struct column that is null for missing keys."""
    on = names(on)

    def pack_values(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            *map(column, on),
            struct(*(column(c) for c in df.columns if c not in on)).alias(name),
        )

    return reduce(
        lambda a, b: a.join(b, on, "full"),
        (pack_values(name, df) for name, df in tables.items()),
    )


def combine_aligned(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    operation: Callable[[Column, Column], Column],
    fill: float | None = None,
) -> DataFrame:
    """Combine two DataFrames element-wise over the union of their keys and columns, using ``fill`` where missing."""
    on = names(on)
    sides = {"_left": left, "_right": right}

    def get_value(side: str, name: str) -> Column:
        default = lit(fill).cast("double")
        return (
            coalesce(col(side)[name], default)
            if name in sides[side].columns
            else default
        )

    value_names = [
        name for name in dict.fromkeys(left.columns + right.columns) if name not in on
    ]
    result_cols = [
        operation(get_value("_left", name), get_value("_right", name)).alias(name)
        for name in value_names
    ]
    return side_by_side(sides, on).select(*map(column, on), *result_cols)


def cartesian_grid(*axes: DataFrame) -> DataFrame:
    """Return the Cartesian product of the distinct rows of each axis.

    Output rows are numbered, partitioned evenly and joined to each axis by index, so the cost is proportional to the
    output size regardless of which axis is large.
    """
    axes = [pin(axis.distinct()) for axis in axes]
    sizes = [axis.count() for axis in axes]
    grid = axes[0].sparkSession.range(math.prod(sizes)).toDF("_cell")
    for index, (axis, size) in enumerate(zip(axes, sizes)):
        indexed = with_position(axis, axis.columns, name="_place", n_rows=size)
        position = integer_divide("_cell", math.prod(sizes[index + 1 :]) or 1) % (
            size or 1
        )
        grid = lookup(
            grid.withColumn("_place", position),
            indexed,
            "_place",
            small=fits_broadcast(axis),
        ).drop("_place")
    return grid.drop("_cell")


def concat(tables: Sequence[DataFrame], shared_only: bool = False) -> DataFrame:
    """Union ``tables`` by column name, keeping all columns or, with ``shared_only``, only the shared ones."""
    if shared_only:
        shared_cols = [
            column(name)
            for name in tables[0].columns
            if all(name in df.columns for df in tables)
        ]
        tables = [df.select(*shared_cols) for df in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
