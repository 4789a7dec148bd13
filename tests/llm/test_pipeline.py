import random

import pytest

import corpus_pipeline
from fitloom.runtime.storage import stash
from tests.llm.corpora import generate_text, words

DOCUMENT_TABLE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# A made-up insult.
TOXIC_WORD = "grobnik"


def as_documents(rows):
    return [
        (
            doc_id,
            text,
            None,
            [None, "a", "b", "b"][len(text or "") % 4],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def planted(frame, tmp_path_factory):
    rng = random.Random(15)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: generate_text(rng, 150, 100_000) for doc_id in range(300)}
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 25)
    long_text = generate_text(rng, 5000)
    texts |= {doc_id: f"{texts[doc_id]} {TOXIC_WORD}" for doc_id in range(200, 260)}
    texts |= {
        1: texts[0],
        2: long_text,
        3: f"{long_text} more",
        6: f"{benchmark_text} {texts[6]}",
        7: passage,
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{passage}" for doc_id in (4, 5)}
    labels = [
        (doc_id, int(TOXIC_WORD in text))
        for doc_id, text in texts.items()
        if doc_id % 2
    ]
    frame(as_documents(texts.items()), DOCUMENT_TABLE_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame([(0, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir, texts


def test_removes_injected_cases_and_preserves_clean_documents(spark, planted):
    data_dir, texts = planted
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stash(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.join(filtered_df, "doc_id", "left_anti").collect()
            }
        )
        docs = filtered_df
    assert dropped_ids == [set(range(200, 260)), {1, 3}, {7}, {6}]
    rows = docs.collect()
    assert {
        row.doc_id: len(words(row.text))
        for row in rows
        if row.text != texts[row.doc_id]
    } == {5: 150}
    assert all(row.n_chars == len(row.text) for row in rows)

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row[:5] for row in mixed_rows} <= {tuple(row) for row in rows}
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * sum(len(words(row.text)) for row in rows), rel=0.05
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, documents, odd_rows, planted, name, stage
):
    docs = documents(as_documents(odd_rows), DOCUMENT_TABLE_SCHEMA)
    result = stage(spark, docs, planted[0])
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.mix_sources
    rows = result.collect()
    assert len(rows) > len(odd_rows) / 2 and {
        (row.key, row.row, row["a.b"]) for row in rows
    } == {("key", "row", "a.b")}
    assert (
        stage(spark, documents([], DOCUMENT_TABLE_SCHEMA), planted[0]).collect() == []
    )
