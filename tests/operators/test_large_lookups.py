from fitloom.operators import joins


def test_large_table_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    spark.range(50).selectExpr("id", "array_repeat(id, 784) AS pixels").write.parquet(
        str(tmp_path / "images")
    )
    joined_df = joins.lookup(
        spark.range(49, 51), spark.read.parquet(str(tmp_path / "images")), "id"
    )
    assert dict(joined_df.collect()) == {49: [49] * 784, 50: None}
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
