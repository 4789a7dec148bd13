"""Tests that rows with duplicate or null IDs are distinguished by their text. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from fitloom.llm.decontamination import contamination_report, drop_contaminated
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.substrings import deduplicate_substrings
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return two unrelated texts whose 32-bit hashes collide, as is expected among a few hundred thousand texts."""
    leaked_df, clean_df = (
        spark.range(200_000)
        .select(format_string(pattern, "id").alias("text"))
        .withColumn("hash", F.hash("text"))
        for pattern in ("leaked answer number %d here", "a harmless note on day %d")
    )
    return leaked_df.join(clean_df, "hash").orderBy("hash").first()[1:]


@pytest.mark.parametrize("doc_id", [None, 5])
def test_contamination_flags_only_the_matching_text(documents, look_alikes, doc_id):
    docs = documents([(doc_id, text) for text in look_alikes])
    items = documents([(1, "leaked answer")], "item_id bigint, text string")
    assert [row.text for row in drop_contaminated(docs, items).collect()] == [
        look_alikes[1]
    ]
    assert sorted(row.n_hit for row in contamination_report(docs, items).collect()) == [
        0,
        2,
    ]


def test_deduplication_keeps_distinct_texts_with_null_ids(documents, look_alikes):
    deduped_df = drop_near_duplicates(documents([(None, text) for text in look_alikes]))
    assert sorted(row.text for row in deduped_df.collect()) == sorted(look_alikes)


def test_duplicate_substring_is_removed_only_from_the_matching_text(
    documents, look_alikes
):
    repeated, unrelated = look_alikes
    deduped_df = deduplicate_substrings(
        documents([(1, repeated), (2, repeated), (2, unrelated)]), 3
    )
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        [(1, repeated), (2, ""), (2, unrelated)]
    )
