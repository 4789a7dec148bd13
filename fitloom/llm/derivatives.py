"""Derive metadata (WAT) and plain-text (WET) records from WARC response records without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    when,
)

from fitloom.llm import blocks, warc
from fitloom.llm.responses import RESPONSE_SCHEMA, parse_response
from fitloom.runtime.batches import map_batches
from fitloom.runtime.storage import pin

_SOURCE_HEADER_MAP = {
    "refers_to": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "source_block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
}


def _parse_responses(records: DataFrame) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch):
        for row_slice in blocks.text_slices(batch["block"]):
            rows = batch[row_slice]
            yield {name: rows[name] for name in passthrough} | {
                "http": map(parse_response, rows["block"].to_pylist())
            }

    header_cols = {
        name: warc.header(field) for name, field in _SOURCE_HEADER_MAP.items()
    }
    header_cols["source_block_digest"] = coalesce(
        header_cols["source_block_digest"], warc.digest(col("block"))
    )
    is_truncated = octet_length("block") < warc.header("Content-Length").try_cast(
        "long"
    )
    header_cols["truncated"] = coalesce(
        header_cols["truncated"], when(is_truncated, "unspecified")
    )
    responses = records.select("headers", "block").filter(
        lower(warc.header("WARC-Type")) == "response"
    )
    passthrough = {"headers": warc.HEADERS_SCHEMA} | dict.fromkeys(
        header_cols, "string"
    )
    schema = (
        "".join(f"`{name}` {dtype}, " for name, dtype in passthrough.items())
        + f"http {RESPONSE_SCHEMA}"
    )
    return map_batches(responses.withColumns(header_cols), parse_batch, schema)


def _metadata() -> Column:
    """Build a metadata record's JSON payload from the source record's headers, digests and parsed HTTP response."""
    http = col("http")
    page = struct(*(http[name].alias(name) for name in ("title", "metas", "links")))
    return to_json(
        struct(
            col("headers").alias("warc_headers"),
            col("source_block_digest").alias("block_digest"),
            col("source_payload_digest").alias("payload_digest"),
            http["status"].alias("http_status"),
            http["headers"].alias("http_headers"),
            http["media_type"].alias("media_type"),
            when(http["links"].isNotNull(), page).alias("page"),
            http["problem"].alias("problem"),
        )
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Return a metadata record for each WARC response in ``records``, plus a conversion record if it has text.

    Both reference the response in ``WARC-Refers-To``, keep its URI and date, and include their own block digest. The
    metadata record references its conversion record in ``WARC-Concurrent-To`` and contains all of the source's WARC and
    HTTP headers. The main fields are exposed as columns alongside the ``headers`` and ``block`` used by ``write_warc``.

    Other record types and rows without headers are skipped. Null, unparseable or non-text responses produce only a
    metadata record, and an empty page produces an empty conversion record. Headers missing from the source are omitted,
    except for the block digest, which is computed. ``WARC-Truncated`` is set if the response was truncated, either by
    the crawler or in its file. Ids are derived deterministically from the source, so duplicate rows produce duplicate
    records. Extra columns are ignored.
    """

    def derive_id(warc_type: str) -> Column:
        return warc.record_id(lit(warc_type), *map(col, _SOURCE_HEADER_MAP))

    def build_record(
        warc_type: str, content_type: str, content: Column, concurrent_to: Column
    ) -> Column:
        fields = {
            "record_id": derive_id(warc_type),
            "warc_type": lit(warc_type),
            "concurrent_to": concurrent_to.cast("string"),
            "content_type": lit(content_type),
            "block": content.cast("binary"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    text = col("http.text")
    metadata = build_record(
        "metadata",
        "application/json",
        _metadata(),
        when(text.isNotNull(), derive_id("conversion")),
    )
    conversion = build_record(
        "conversion", "text/plain; charset=utf-8", text, lit(None)
    )
    derived = _parse_responses(records).select(
        *_SOURCE_HEADER_MAP, inline(array(metadata, conversion))
    )
    derived = derived.filter(col("block").isNotNull()).withColumn(
        "block_digest", warc.digest(col("block"))
    )
    header_map = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "WARC-Truncated": "truncated",
        "Content-Type": "content_type",
    }
    headers = {name: col(source) for name, source in header_map.items()} | {
        "Content-Length": octet_length("block")
    }
    digest_cols = ("source_block_digest", "source_payload_digest")
    return derived.select(
        *header_map.values(),
        *digest_cols,
        warc.make_headers(headers).alias("headers"),
        "block",
    )


def write_derivatives(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> dict[str, int]:
    """Convert the WARC files under ``archive_dir`` to new ``wat`` and ``wet`` directories and return record counts."""
    derived = pin(
        derive_records(warc.read_warc(spark, archive_dir)).select(
            "warc_type", "headers", "block"
        )
    )
    return {
        fmt: warc.write_warc(
            derived.filter(col("warc_type") == warc_type),
            f"{output_dir}/{fmt}",
            f".warc.{fmt}.gz",
        )
        for fmt, warc_type in (("wat", "metadata"), ("wet", "conversion"))
    }
