"""Archive web pages as WARC files with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.warc_source import read_warc, write_warc
from lectern.operators.joins import materialize_lookup

# Standard WARC profile for a revisit record whose payload digest matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)``, encoding the HTML as UTF-8.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and its duplicates as revisits. Rows with a null id, and all rows tied
    for the smallest id, are responses. A null ``html`` becomes an empty payload and a null ``url``
    is omitted. Other columns are ignored, and empty input produces an empty directory.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = payloads.filter(F.length("payload") >= min_revisit_bytes)
    id_ranges = eligible.groupBy("content").agg(
        F.expr("min(page_id) AS original"), F.expr("max(page_id) AS last")
    )
    originals = materialize_lookup(
        id_ranges.filter("original < last").drop("last"), "32"
    )
    with_originals = payloads.join(originals, "content", "left")
    write_warc(_to_warc_records(with_originals, captured_at or datetime.now(UTC)), path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per page.

    Size and digest (base32 SHA-1) describe the full payload. They are computed from the payload
    for responses and read from the headers for revisits. ``refers_to`` is the response's page id.
    """
    records = read_warc(spark, path, "record_type IN ('response', 'revisit')")
    is_response = F.col("record_type") == "response"
    declared_size = F.regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return records.select(
        _numeric_field("page-id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, _sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        _numeric_field("refers-to-page-id").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages as ``page_id, url, html``, resolving revisits to response payloads."""
    page_cols = _numeric_field("page-id").alias("page_id"), F.col("target_uri").alias(
        "url"
    )
    html = F.col("payload").cast("string").alias("html")
    responses = read_warc(spark, path, "record_type = 'response'")
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    payload_lookup = responses.select(F.col("record_id").alias("refers_to"), html)
    resolved_revisits = revisits.select(*page_cols, "refers_to").join(
        payload_lookup, "refers_to"
    )
    return responses.select(*page_cols, html).unionByName(
        resolved_revisits.drop("refers_to")
    )


def _to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.expr("page_id > original")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    original_id = F.when(is_revisit, F.col("original"))
    id_fields = F.lit("Page-ID"), "page_id", F.lit("Refers-To-Page-ID"), original_id
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("original", date)).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(*id_fields).cast("map<string, string>").alias("other_fields"),
        F.format_string(header_template, F.length("payload")).alias("http_headers"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a deterministic UUID, so a revisit can reference its response without a lookup."""
    digest = F.md5(
        F.concat_ws(
            " ", F.lit(date), F.col(page_id_col).cast("string"), F.hex("content")
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha1(payload_col: str) -> Column:
    """Return the base32-encoded SHA-1 digest, converting 40 bits at a time."""
    chunks = f"regexp_extract_all(sha1({payload_col}), '.{{10}}', 0)"
    digits = F.expr(
        f"array_join(transform({chunks}, x -> lpad(conv(x, 16, 32), 8, '0')), '')"
    )
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _numeric_field(field: str) -> Column:
    return F.try_element_at("other_fields", F.lit(field)).try_cast("long")
