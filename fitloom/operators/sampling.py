"""Splits, folds, resamples and mini-batches of exact sizes.

Every random choice is a hash of the seed and the row's unique ``key``, so results do not depend on row order.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from fitloom.functions import draws
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import all_finite, min_max_scale, safe_divide
from fitloom.operators import ordering
from fitloom.operators.summaries import column_statistics
from fitloom.runtime import noise
from fitloom.runtime.batches import apply_arrow_udf, to_numpy
from fitloom.runtime.frames import (
    collect_bounded,
    column,
    create_local_dataframe,
    names,
)
from fitloom.runtime.storage import pin

MAX_STRATA = 100_000

Names = str | Sequence[str]


def sample_rows(
    df: DataFrame,
    key: Names,
    size: int,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are prefiltered with a margin of eight standard deviations, so each partition sends only its share.
    """
    n_rows = df.count() if n_rows is None else n_rows
    rand = draws.uniform(names(key), "sample", seed)
    return (
        df.filter(rand < (size + 8 * math.sqrt(size) + 50) / max(n_rows, 1))
        .orderBy(rand)
        .limit(size)
    )


def shuffle(
    df: DataFrame,
    key: Names,
    seed=DEFAULT_SEED,
    by: Names = (),
    name="shuffle_position",
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's position in a random permutation of its group."""
    hashed = df.withColumn(
        "_draw", draws.random_bits([*names(by), *names(key)], "shuffle", seed)
    )
    return ordering.with_position(
        hashed, ["_draw", *names(key)], by, name, n_rows
    ).drop("_draw")


def fraction_to_count(n_rows: int, fraction: float, upwards: bool = False) -> int:
    """Round ``fraction * n_rows`` down, or up if ``upwards`` is set, avoiding floating-point error."""
    return (math.ceil if upwards else math.floor)(
        Fraction(fraction).limit_denominator(10**9) * n_rows
    )


def split_sizes(
    n_rows: int, ratios: dict[str, float], rest: str = "train", upwards: bool = False
) -> dict[str, int]:
    """Return the row count of each split, starting with ``rest``, which takes the remaining rows."""
    sizes = {
        name: fraction_to_count(n_rows, fraction, upwards)
        for name, fraction in ratios.items()
    }
    if sum(sizes.values()) > n_rows:
        raise ValueError(
            f"The sets {ratios} need more than the {n_rows} rows there are."
        )
    return {rest: n_rows - sum(sizes.values()), **sizes}


def _split_name(position: str, sizes: dict[str, int]) -> Column:
    return coalesce(
        *(
            when(col(position) < end, name)
            for name, end in zip(sizes, accumulate(sizes.values()))
        )
    )


def split_ordered(
    df: DataFrame,
    order_by: ordering.Order,
    sizes: dict[str, int],
    name: str = "set_name",
) -> DataFrame:
    """Assign the ordered rows to consecutive named splits; rows beyond the total size get null."""
    numbered = ordering.with_position(df, order_by, name="_place")
    return numbered.withColumn(name, _split_name("_place", sizes)).drop("_place")


def split_random(
    df: DataFrame, key: Names, sizes: dict[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign rows to named splits of exact sizes, adding ``shuffle_position`` and ``set_name``."""
    return shuffle(df, key, seed).withColumn(
        "set_name", _split_name("shuffle_position", sizes)
    )


def split_by_id(
    df: DataFrame, identifier: str, test_ratio: float = 0.2, name: str = "is_test"
) -> DataFrame:
    """Flag test rows by hashing an integer identifier. Needs no shuffle, and assignments are stable as data grows."""
    return df.withColumn(name, draws.is_test_id(identifier, test_ratio))


def _collect_stratum_sizes(df: DataFrame, stratum: str) -> list[tuple]:
    sizes = collect_bounded(df.groupBy(column(stratum)).count(), MAX_STRATA, "strata")
    return sorted(map(tuple, sizes), key=lambda entry: (entry[0] is None, entry[0]))


def _join_stratum_values(
    df: DataFrame, stratum: str, rows: list[tuple], schema: str
) -> DataFrame:
    lookup_df = create_local_dataframe(
        df.sparkSession,
        rows,
        f"_stratum {df.schema[stratum].dataType.simpleString()}, {schema}",
    )
    return df.join(
        broadcast(lookup_df), column(stratum).eqNullSafe(col("_stratum"))
    ).drop("_stratum")


def split_stratified(
    df: DataFrame, key: Names, stratum: str, test_ratio: float = 0.2, seed=DEFAULT_SEED
) -> DataFrame:
    """Sample a proportionally stratified test set, adding ``stratum_size``, ``stratum_test_size`` and ``is_test``.

    Quotas are allocated by the largest remainder method, with ties going to the lower stratum.
    """
    strata = _collect_stratum_sizes(df, stratum)
    n_rows = sum(size for _, size in strata)
    test_size = fraction_to_count(n_rows, test_ratio, upwards=True)
    quotas = [test_size * size // n_rows for _, size in strata]
    by_remainder = sorted(
        range(len(strata)), key=lambda index: -(test_size * strata[index][1] % n_rows)
    )
    for index in by_remainder[: test_size - sum(quotas)]:
        quotas[index] += 1
    shuffled = shuffle(df, key, seed, stratum, "_place", n_rows)
    rows = [(*entry, quota) for entry, quota in zip(strata, quotas)]
    with_quotas = _join_stratum_values(
        shuffled, stratum, rows, "stratum_size bigint, stratum_test_size bigint"
    )
    return with_quotas.withColumn("is_test", expr("_place < stratum_test_size")).drop(
        "_place"
    )


def split_bias(df: DataFrame, stratum: str, samples: dict[str, Column]) -> DataFrame:
    """Compute each stratum's proportion overall and per sample, and each sample's percent error against overall."""
    masks = {"overall": lit(True), **samples}
    counts = df.groupBy(column(stratum)).agg(
        *(count_if(mask).alias(name) for name, mask in masks.items())
    )
    strata = collect_bounded(counts, MAX_STRATA, "strata")
    proportions = {
        name: safe_divide(name, sum(row[name] for row in strata)) for name in masks
    }
    errors = {
        f"{name}_percent_error": 100 * column(name) / col("overall") - 100
        for name in samples
    }
    return (
        create_local_dataframe(df.sparkSession, strata, counts.schema)
        .withColumns(proportions)
        .withColumns(errors)
    )


def assign_folds(
    df: DataFrame,
    order_by: ordering.Order,
    n_folds: int,
    stratum: Names = (),
    name="fold",
) -> DataFrame:
    """Split the ordered rows of each stratum into consecutive folds whose sizes differ by at most one."""
    numbered = ordering.scan(
        df,
        {"_place": ordering.position(), "_size": ordering.group_size()},
        order_by,
        stratum,
    )
    return numbered.withColumn(
        name, ordering.chunk_number("_place", "_size", n_folds)
    ).drop("_place", "_size")


def minibatches(
    df: DataFrame, key: Names, size: int, epochs: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate the rows per ``epoch``, then shuffle and batch each copy; only its last batch may be smaller."""
    n_rows = df.count()
    replicated = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    batch_no = ordering.integer_divide("shuffle_position", size)
    return shuffle(replicated, key, seed, "epoch", n_rows=n_rows * epochs).withColumns(
        {
            "batch_no": batch_no,
            "batch_size": least(lit(size), n_rows - batch_no * size).cast("int"),
            "n_batches": lit(-(-n_rows // size)).cast("long"),
        }
    )


class Resampler:
    """Draws any number of independent samples from a DataFrame, indexing its rows only once."""

    def __init__(self, df: DataFrame, key: Names):
        self.n_rows = df.count()
        self._numbered = pin(
            ordering.with_position(df, names(key), name="_place", n_rows=self.n_rows)
        )

    def draw(
        self,
        n_sets: int,
        size: int | None = None,
        replace: bool = True,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Draw ``n_sets`` samples of ``size`` rows (default: the row count), keyed by ``set_no`` and ``draw_no``."""
        n_rows = self.n_rows
        size = n_rows if size is None else size
        size = size if replace and n_rows else min(size, n_rows)
        draws_df = self._numbered.sparkSession.range(n_sets * size).select(
            ordering.integer_divide("id", size or 1).cast("int").alias("set_no"),
            (col("id") % (size or 1)).alias("draw_no"),
            lit(size).cast("long").alias("set_size"),
        )
        if replace:
            position = draws.integer(
                ["set_no", "draw_no"], "bootstrap", 0, n_rows or 1, seed
            )
        else:
            position = apply_arrow_udf(
                lambda seeds, indices: noise.permute_positions(
                    to_numpy(seeds), to_numpy(indices), n_rows
                ),
                "bigint",
                draws.random_bits("set_no", "subset", seed),
                "draw_no",
            )
        return (
            draws_df.withColumn("_place", position)
            .join(self._numbered, "_place", "left")
            .drop("_place")
        )


def contrastive_pairs(
    df: DataFrame, key: str, label: str, n_pairs: int | None = None, seed=DEFAULT_SEED
) -> DataFrame:
    """Sample pairs of labelled rows: half positive (distinct rows of one class), half negative (different classes).

    Rows are indexed class by class, and each pair samples two indices and joins on them, which avoids a cross join.
    By default there are about as many pairs as rows; the result is empty if either kind of pair is impossible.
    """
    labelled = df.select(column(key).alias("id"), column(label).alias("label")).dropna(
        subset="label"
    )
    classes = sorted(
        _collect_stratum_sizes(labelled, "label"), key=lambda entry: entry[1] == 1
    )
    sizes = [size for _, size in classes]
    n_rows = sum(sizes)
    n_pairable = sum(size for size in sizes if size > 1)
    n_pairs = (
        (n_rows if n_pairs is None else n_pairs) // 2 * 2
        if n_pairable and len(classes) > 1
        else 0
    )
    class_offsets = [
        (*entry, start) for entry, start in zip(classes, accumulate(sizes, initial=0))
    ]
    ranked = ordering.with_position(labelled, "id", "label", "rank", n_rows)
    with_offsets = _join_stratum_values(
        ranked, "label", class_offsets, "size bigint, start bigint"
    )
    numbered = pin(with_offsets.selectExpr("*", "start + rank AS at"))

    pair_no = col("pair_no")
    is_same = col("is_same")
    size = col("size")
    start = col("start")
    positive_parity = draws.integer(
        ordering.integer_divide(pair_no, 2), "pair kind", 0, 2, seed
    )
    pairs = (
        df.sparkSession.range(n_pairs)
        .toDF("pair_no")
        .withColumn("is_same", pair_no % 2 == positive_parity)
    )
    anchor_index = draws.integer(
        pair_no, "left", 0, when(is_same, n_pairable).otherwise(n_rows), seed
    )
    positive_index = (
        start + (col("rank") + draws.integer(pair_no, "right", 1, size, seed)) % size
    )
    negative_index = (
        start + draws.integer(pair_no, "right", size, n_rows, seed)
    ) % n_rows
    anchors = pairs.withColumn("at", anchor_index).join(numbered, "at", "left")
    anchors = anchors.withColumn(
        "at", when(is_same, positive_index).otherwise(negative_index)
    )
    anchors = anchors.selectExpr(
        "pair_no", "is_same", "at", "id AS left_id", "label AS left_label"
    )
    joined = anchors.join(numbered, "at", "left")
    return joined.selectExpr(
        "pair_no",
        "left_id",
        "id AS right_id",
        "left_label",
        "label AS right_label",
        "is_same",
    )


def downsample_points(
    df: DataFrame, key: str, coordinates: Sequence[str], bins: int = 20
) -> DataFrame:
    """Bin the points into a grid over their range and keep the point with the lowest key in each occupied cell."""
    points = df.filter(all_finite(*coordinates))
    bounds = column_statistics(points, coordinates, ["min", "max"])
    scaled = {
        axis: min_max_scale(name, *bounds[name])
        for axis, name in enumerate(coordinates, start=1)
    }
    cell_indices = [
        least(floor(x * bins), lit(bins - 1)).cast("int").alias(f"cell_{axis}")
        for axis, x in scaled.items()
    ]
    return points.groupBy(*cell_indices).agg(
        count("*").alias("n_points"),
        F.min(column(key)).alias(key),
        *(min_by(x, column(key)).alias(f"scaled_{axis}") for axis, x in scaled.items()),
    )
