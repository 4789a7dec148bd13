"""Detect benchmark contamination with a prefix-filtered set join, implemented with DataFrame operations only.

Each benchmark window is a set of shingles with offsets. A document can contain a window only if it contains all of its
shingles, so with shingles ordered by ascending corpus frequency, the prefix filter needs only the rarest one
(Chaudhuri, Ganti and Kaushik, 2006). That shingle is the join key. Its offset gives the window's start position, which
is used to prune candidates by length and position. The remaining candidates are verified word by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fitloom.llm import expressions
from fitloom.llm.expressions import row_key
from fitloom.operators.joins import fits_broadcast, salted_join
from fitloom.operators.ordering import first_per_group
from fitloom.runtime.storage import pin

# Matches a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually so that Java
# compiles them into a single lookup table; the same character class written as ranges is ten times slower.
WORD = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def _words() -> Column:
    return expressions.words(
        expressions.lower_ascii(expressions.null_to_empty("text")), WORD
    ).alias("words")


def _shingle_hash(start: Column, size: int) -> Column:
    """Hash ``size`` words from ``start``. Out-of-range indices are skipped, so a short item forms a single shingle."""
    return xxhash64(*(get("words", start + i) for i in range(size)))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of all benchmark items as ``words`` and ``item_ids``."""
    items = benchmark.select("item_id", _words())
    starts = sequence(lit(1), greatest(F.size("words") - window + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).withColumn(
        "words", F.slice("words", col("start"), window)
    )
    return (
        windows.filter(F.size("words") > 0)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per document, word position and shingle size required by the benchmark."""
    # A non-outer explode would make Spark filter out empty arrays first, tokenizing every text twice.
    exploded = docs.select("*", posexplode_outer("words").alias("place", "word")).drop(
        "word"
    )
    hashes = [_shingle_hash(col("place"), size) for size in sizes]
    return exploded.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    )


def _select_rarest_shingles(
    windows: DataFrame, doc_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, dropping the window if no document contains it."""
    offsets = sequence(lit(0), greatest(F.size("words") - shingle_words, lit(0)))
    window_shingles = windows.withColumn("offset", explode(offsets))
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle_hash(col("offset"), shingle_words)
    )
    distinct_shingles = pin(window_shingles.select("shingle").distinct())
    if fits_broadcast(distinct_shingles):
        doc_shingles = doc_shingles.join(
            broadcast(distinct_shingles), "shingle", "left_semi"
        )
    shingle_counts = window_shingles.join(
        doc_shingles.groupBy("shingle").count(), "shingle", "left"
    ).fillna(0, "count")
    rarest = first_per_group(shingle_counts, "words", ["count", "offset"], 1).filter(
        "count > 0"
    )
    return pin(
        rarest.select("shingle", "offset", "item_ids", col("words").alias("window"))
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle_words: int = 3
) -> DataFrame:
    """Return each benchmark window match: document ``key``, ``start`` and ``stop`` word offsets, and ``item_ids``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ASCII case and punctuation
    are ignored. ``shingle_words`` affects performance only. The corpus is scanned twice, and is shuffled only if the
    benchmark's measured size is too large to broadcast.
    """
    if min(window, shingle_words) < 1:
        raise ValueError("window and shingle_words must be positive.")
    windows = pin(_benchmark_windows(benchmark, window))
    shingle_sizes = (
        windows.select(least(F.size("words"), lit(shingle_words))).distinct().collect()
    )
    tokenized = docs.select(row_key().alias("key"), _words())
    shingles = _document_shingles(
        tokenized, sorted(row[0] for row in shingle_sizes) or [shingle_words]
    )
    shingles = shingles.withColumn("n_words", F.size("words"))
    prefixes = _select_rarest_shingles(
        windows, shingles.select("shingle"), shingle_words
    )

    start = col("place") - col("offset")
    length = F.size("window")
    within_bounds = (length <= col("n_words")) & start.between(
        0, col("n_words") - length
    )
    if fits_broadcast(prefixes):
        candidates = shingles.join(broadcast(prefixes), "shingle")
    else:
        prefix_matches = salted_join(
            shingles.drop("words"), prefixes, "shingle", "inner"
        ).filter(within_bounds)
        candidates = prefix_matches.join(tokenized.distinct(), "key")
    is_match = when(within_bounds, F.slice("words", start + 1, length) == col("window"))
    return candidates.filter(is_match).select(
        "key", start.alias("start"), (start + length).alias("stop"), "item_ids"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, merged ``spans`` of matched words, ``n_hit`` and ``item_ids`` per input row.

    Null or empty text has no words, in both documents and benchmark items. Items with a null id still match but are
    omitted from ``item_ids``, which is deduplicated. Duplicate rows and rows with null or duplicate document ids each
    get their own result. Extra columns are ignored.
    """
    hits = (
        find_overlaps(docs, benchmark, window)
        .groupBy("key")
        .agg(
            collect_set(struct("start", "stop")).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_words = expressions.word_count("text", WORD)
    report = docs.select(
        "doc_id", row_key().alias("key"), n_words.alias("n_words")
    ).join(hits, "key", "left")
    report = report.withColumn("spans", expressions.merge_spans(col("spans")))
    n_hit = expressions.total_length(col("spans"))
    item_ids = coalesce("item_ids", array())
    return report.select(
        "doc_id", "n_words", "spans", n_hit.alias("n_hit"), item_ids.alias("item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns. Rows with null or empty text are kept."""
    join_key = expressions.unique_column_name(docs, "key")
    contaminated = pin(
        find_overlaps(docs, benchmark, window)
        .select(col("key").alias(join_key))
        .distinct()
    )
    contaminated = (
        broadcast(contaminated) if fits_broadcast(contaminated) else contaminated
    )
    return docs.join(contaminated, row_key() == col(join_key), "left_anti")
