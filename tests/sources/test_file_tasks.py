from fitloom.runtime.session import get_parallelism
from fitloom.sources import files
from fitloom.sources.records import read_numbered_lines


def test_partition_count_scales_with_input_size_up_to_one_per_file(
    spark, tmp_path, monkeypatch
):
    n_files = 2 * get_parallelism(spark)
    for i in range(n_files):
        (tmp_path / f"{i}.txt").write_text(str(i))
    assert read_numbered_lines(
        spark, str(tmp_path)
    ).rdd.getNumPartitions() == get_parallelism(spark)
    monkeypatch.setattr(files, "BYTES_PER_FILE", 1)
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() == n_files
    assert sorted(int(row.raw_line) for row in lines_df.collect()) == list(
        range(n_files)
    )


def test_empty_directory_returns_no_lines(spark, tmp_path):
    assert read_numbered_lines(spark, str(tmp_path)).collect() == []
