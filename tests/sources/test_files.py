import gzip
import io
import json
import tarfile

import numpy as np
import pytest

from fitloom.plans.agents.frames import summarise_frame_files
from fitloom.plans.districts.inputs import CATEGORY, KEY, MEASURES, read_districts
from fitloom.plans.streams.arrivals import stream_record_ingest
from fitloom.sources import (
    archives,
    array_shards,
    delimited,
    files,
    image_files,
    records,
    synthetic,
)
from fitloom.sources.gdp import check_headers
from tests.comparing import assert_close, rows


def test_read_csv_infers_schema_with_custom_format_options(spark, tmp_path):
    (tmp_path / "gdp.tsv").write_bytes(
        "Country\t2015\tCOUNTRY\tYear\nCôte, La\t1,234.5\tn/a\t2,013\nB\tn/a\tb\t\n".encode(
            "latin-1"
        )
    )
    df = delimited.read_csv(
        spark,
        str(tmp_path),
        sep="\t",
        encoding="latin1",
        thousands=",",
        na_values=["n/a"],
    )
    assert df.dtypes == [
        ("Country", "string"),
        ("2015", "double"),
        ("COUNTRY_1", "string"),
        ("Year", "bigint"),
    ]
    assert rows(df) == [("B", None, "b", None), ("Côte, La", 1234.5, None, 2013)]


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    rng, chars = np.random.default_rng(0), list(
        "a ,\"\\\n\r\t#'\x00\x1a\x85\u2028\ufeff"
    )
    texts = [
        "".join(chars[index] for index in rng.integers(len(chars), size=i % 5))
        for i in range(6000)
    ]
    df = frame(
        zip(range(3000), texts[::2], texts[1::2]), "id int, first string, last string"
    )
    delimited.write_csv(df, str(tmp_path / "csv"))
    assert rows(
        delimited.read_written_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == rows(df)


def test_read_districts_from_plain_and_archived_csv(spark, tmp_path):
    content = f"{KEY},{','.join(MEASURES)},{CATEGORY}\r\n7,1,2,3,4,,6,7,8,9,<1H OCEAN\r\n".encode()
    (tmp_path / "plain.csv").write_bytes(content)
    with tarfile.open(tmp_path / "packed.tgz", "w:gz") as archive:
        archive.add(tmp_path, "data")
    for name, source in (("plain.csv", "csv"), ("packed.tgz", "archive")):
        assert rows(read_districts(spark, str(tmp_path / name), source)) == [
            (7, 1, 2, 3, 4, None, 6, 7, 8, 9, "<1H OCEAN", None)
        ]


@pytest.fixture(params=["plain", "archived"])
def read_declared(request, spark, tmp_path):
    """Reads the given text as a CSV file with the schema ``a int, b string``."""

    def read(content: str, **options):
        (tmp_path / "file.csv").write_text(content)
        with tarfile.open(tmp_path / "packed.tgz", "w:gz") as archive:
            archive.add(tmp_path / "file.csv", "file.csv")
        if request.param == "plain":
            return delimited.read_csv(
                spark, str(tmp_path / "file.csv"), "a int, b string", **options
            ).collect()
        return delimited.read_archived_csv(
            spark, str(tmp_path), "a int, b string", **options
        ).collect()

    return read


def test_schema_columns_are_matched_by_name(read_declared):
    assert read_declared('b,a\n"2,x",1\n,\n') == [(1, "2,x"), (None, None)]
    with pytest.raises(Exception, match="has the columns"):
        read_declared("a,c\n1,2\n")


def test_malformed_records_raise_or_populate_error_column(read_declared):
    content = "a,b\n1,x\njunk,y\n3\n4,z,extra\n"
    expected = [
        (1, "x", None),
        (None, "y", {"a": "junk"}),
        (3, None, {"_line": "3"}),
        (4, "z", {"_line": "4,z,extra"}),
    ]
    assert read_declared(content, bad_cells="bad") == expected
    with pytest.raises(Exception, match="do not fit the declared schema"):
        read_declared(content)


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        delimited.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_same_named_files_in_different_directories_are_each_ingested_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "_BYTES_PER_BATCH", 10)
    input_dir = tmp_path / "in put"
    content = b"header\n1,2,3\n4,5,6\n7,8,9"
    expected = []
    for name in ("d1/part.csv", "d2/part.csv", "d2/part.csv.gz"):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        expected += [(name, line_no, 3 * line_no - 3) for line_no in (2, 3, 4)]
        ingested_df = stream_record_ingest(
            spark, str(input_dir), str(tmp_path / "out"), from_files=True
        )
        assert rows(ingested_df.select("file_name", "line_no", "target")) == expected


def test_read_json_keyed_by_row_label(spark, tmp_path):
    (tmp_path / "people.json").write_text(
        '{"ann": {"weight": 68.5},\n "bo": {"weight": null}}'
    )
    people_df = delimited.read_keyed_json(spark, str(tmp_path), "name", "weight double")
    assert rows(people_df) == [("ann", 68.5), ("bo", None)]


def test_read_keyed_json_parses_in_chunks_and_rejects_truncated_files(spark, tmp_path):
    people = {f'"{i}", \\': {"note": "}" * 40} for i in range(40_000)} | {
        "nobody": None
    }
    (tmp_path / "whole.json").write_text(json.dumps(people, indent=1))
    (tmp_path / "cut.json").write_text(json.dumps(people)[:-30])
    actual = delimited.read_keyed_json(
        spark, str(tmp_path / "whole.json"), "name", "note string"
    ).collect()
    assert dict(actual) == {
        name: record and record["note"] for name, record in people.items()
    }
    with pytest.raises(Exception, match="no JSON object"):
        delimited.read_keyed_json(
            spark, str(tmp_path / "cut.json"), "name", "note string"
        ).collect()


def test_parse_records_fills_empty_fields_with_defaults(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x1, x2 , target\r\n1.,  , 0\r\n\r\n")
    parsed_df = records.parse_records(records.read_numbered_lines(spark, str(tmp_path)))
    assert rows(parsed_df.drop("raw_line")) == [
        ("a.csv", 2, [1, -1], 0, True),
        ("a.csv", 3, None, None, False),
    ]


def test_invalid_or_missing_gdp_headers_are_flagged(frame):
    lines = [
        ("a", 1, b"Country\t\t\t\t\t2015\t"),
        ("b", 1, b"Country\t2015"),
        ("c", 2, b"Country\t\t\t\t\t2015\t"),
    ]
    result_df = check_headers(
        frame(lines, "file_name string, line_no bigint, raw_line binary")
    )
    assert rows(result_df) == [("a", True), ("b", False), ("c", False)]


@pytest.mark.parametrize("archive_format", archives.ARCHIVE_FORMATS)
def test_archives_round_trip_and_are_not_overwritten(
    spark, frame, tmp_path, archive_format
):
    members_df = frame(
        [("a/empty", b""), ("a/é", b"\x00\xff"), ("b/" + "long" * 40, b"x" * 70_000)],
        "member string, content binary",
    )
    output_dir = str(tmp_path / "with space 100%")
    assert archives.write_archives(members_df, output_dir, archive_format) == 3
    assert rows(archives.read_archives(spark, output_dir).drop("archive")) == rows(
        members_df
    )
    with pytest.raises(FileExistsError):
        archives.write_archives(members_df, output_dir, archive_format)


def test_files_are_labelled_by_parent_directory(spark, tmp_path):
    (tmp_path / "spam").mkdir()
    (tmp_path / "ham" / "100% old").mkdir(parents=True)
    for name in (
        "spam/long.enough",
        "spam/short",
        "spam/.hidden",
        "ham/100% old/_nested",
        "spam/_draft-0123",
    ):
        (tmp_path / name).write_bytes(b"x")
    (tmp_path / "ham" / "is.empty").touch()
    expected = [
        ("100% old", "_nested", b"x"),
        ("ham", "is.empty", b""),
        ("spam", ".hidden", b"x"),
    ]
    assert rows(files.read_labelled_files(spark, str(tmp_path), 6)) == [
        *expected,
        ("spam", "long.enough", b"x"),
    ]


@pytest.mark.parametrize("shard_format", array_shards.SHARD_FORMATS)
def test_shards_with_mismatched_width_are_rejected(
    spark, frame, tmp_path, shard_format
):
    vectors_df = frame(
        [(2**63 - 1, [0.5, -1.0, 3.0, 4.0])], "id bigint, x array<double>"
    )
    output_dir = str(tmp_path / "shards")
    array_shards.write_array_shards(vectors_df, output_dir, "id", "x", shard_format)
    assert rows(
        array_shards.read_array_shards(spark, output_dir, "id", "x", shard_format, 4)
    ) == rows(vectors_df)
    with pytest.raises(Exception, match="does not hold"):
        array_shards.read_array_shards(
            spark, output_dir, "id", "x", shard_format, 2
        ).collect()


def test_shards_with_pickled_objects_are_rejected(spark, tmp_path):
    buffer = io.BytesIO()
    np.savez(buffer, ids=[1], values=np.array([[{}]], dtype=object))
    (tmp_path / "part.npz").write_bytes(buffer.getvalue())
    with pytest.raises(Exception, match="allow_pickle"):
        array_shards.read_array_shards(
            spark, str(tmp_path), "id", "x", "npz", 1
        ).collect()


def test_png_files_round_trip(spark, frame, tmp_path):
    pixels = np.arange(24, dtype=np.uint8) * 11
    output_dir = str(tmp_path / "images")
    image_files.write_png_files(
        frame([("a b+.png", pixels.tobytes())], "file_name string, rgb binary"),
        output_dir,
        (2, 4, 3),
    )
    *image_fields, scaled = (
        image_files.read_images(spark, output_dir)
        .withColumn("scaled", image_files.scaled_pixels())
        .first()
    )
    assert image_fields == ["a b+.png", 2, 4, 3, pixels.tobytes()]
    assert_close(scaled, pixels / 255)


def test_frame_files_are_summarised_by_channel_and_row(spark, frame, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (3, 5, 3), np.uint8)
    output_dir = str(tmp_path / "frames")
    images_df = frame(
        [("game_-7_frame_12.png", pixels.tobytes())], "file_name string, rgb binary"
    )
    image_files.write_png_files(images_df, output_dir, pixels.shape)
    summary = summarise_frame_files(spark, output_dir).first()
    assert summary[:5] == (-7, 12, 3, 5, 3)
    assert_close(
        [*summary[5:8], *summary[8]],
        np.append(pixels.mean(axis=(0, 1)), pixels.mean(axis=(1, 2))) / 255,
    )


def test_synthetic_data_generators(spark):
    assert_close(
        [value for _, value in rows(synthetic.arange(spark, 1, 2, 0.3))],
        np.arange(1, 2, 0.3),
    )
    assert_close(
        [value for _, value in rows(synthetic.linspace(spark, 0, 5 / 3, 6))],
        np.linspace(0, 5 / 3, 6),
    )
    assert rows(synthetic.from_function(spark, (2, 3), lambda i, j: 10 * i + j)) == [
        (i, j, 10 * i + j) for i, j in np.ndindex(2, 3)
    ]
    arc_points = np.array(
        [row.x for row in synthetic.make_dataset(spark, "arc", 20, noise=0).collect()]
    )
    assert np.linalg.matrix_rank(arc_points) == 2
