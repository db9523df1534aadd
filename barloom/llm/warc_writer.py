"""Write pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128

from barloom.llm.batches import blocks
from barloom.llm.tables import id_column, text_column
from barloom.llm.warc_records import format_record, gzip_compressor
from barloom.runtime.files import Location
from barloom.runtime.scratch import materialize
from barloom.runtime.sizing import LookupTable
from barloom.runtime.workers import Batches, Columns, draft_in, map_batches, tuples

_PAGE_URN = "urn:barloom:page:"
# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
_URI_CHARACTERS = "!#$%&'()*+,-./:;=?@[]_~"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 * 2**20,
    compression_level: int = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``; return ``path, records`` per archive.

    Each archive is a single gzip stream over about ``archive_bytes`` of records, which minimizes
    transfer size; use ``normalise_archives`` to make it seekable. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and its duplicates get revisit records. Duplicate detection shuffles digests, not payloads.
    Archives are named by content hash, so task retries are safe. Use the returned manifest
    instead of listing the output directory.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload.
    A null URL is written as ``about:blank``. Duplicate rows each get a record, rows with a null id
    are always responses, extra columns are ignored, and empty input produces no archives.
    """
    output_path = Location(pages.sparkSession, output_dir).full_path
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        id_column("page_id"),
        text_column("url"),
        text_column("html").cast("binary").alias("payload"),
    )
    revisits = LookupTable.of(_find_revisits(payloads, min_revisit_bytes))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = (
            _format_page_record(warc_date, *row)
            for block in blocks(batches)
            for row in tuples(block)
        )
        for first in records:
            name, count = _write_archive(
                chain([first], records), output_path, archive_bytes, compression_level
            )
            yield [f"{output_path}/{name}"], [count]

    joined_df = payloads.join(revisits.join_side, "page_id", "left")
    return materialize(
        map_batches(joined_df, write_partition, "path string, records bigint")
    )


def page_id_in(record_id: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or null if absent."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("bigint")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its (digest, original page id) pairs."""
    digests = materialize(
        payloads.filter(F.length("payload") >= min_bytes).select(
            "page_id", F.sha2("payload", 256).alias("digest")
        )
    )
    # Materialize the aggregate so Spark's skew join optimization can split a hot digest.
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
    )
    return (
        digests.join(originals, "digest")
        .filter(F.col("page_id") > F.col("original"))
        .groupBy("page_id")
        .agg(F.collect_set(F.struct("digest", "original")).alias("originals"))
    )


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    originals: list[dict] | None,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    original_id = next(
        (entry["original"] for entry in originals or () if entry["digest"] == digest),
        None,
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Refers-To": _format_record_id(original_id, digest),
        "WARC-Profile": _REVISIT_PROFILE,
    }
    return format_record(fields | revisit_fields, http_headers)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<{_PAGE_URN}{'unknown' if page_id is None else page_id}:{digest[:16]}>"


def _write_archive(
    records: Iterator[bytes],
    output_dir: str,
    archive_bytes: int,
    compression_level: int,
) -> tuple[str, int]:
    """Write records until ``archive_bytes`` is reached; return the file name and record count."""
    compressor = gzip_compressor(compression_level)
    hasher = xxh3_128()
    count = 0
    size = 0
    with draft_in(output_dir) as temp_file:
        for record in records:
            temp_file.stream.write(compressor.compress(record))
            hasher.update(record)
            count, size = count + 1, size + len(record)
            if size >= archive_bytes:
                break
        temp_file.stream.write(compressor.flush())
        temp_file.publish(name := f"{hasher.hexdigest()}.warc.gz")
    return name, count
