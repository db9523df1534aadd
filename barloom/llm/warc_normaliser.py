"""Making WARC archives seekable.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. The normaliser decompresses it once and writes each record as a separate gzip member, with
a sidecar index of offsets. Any task can then fetch any record with one ranged read.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from barloom.llm import warc_records as records
from barloom.llm.batches import BLOCK_BYTES
from barloom.runtime.files import Location
from barloom.runtime.scratch import materialize
from barloom.runtime.workers import (
    Batches,
    Columns,
    draft_in,
    map_batches,
    open_file,
    tuples,
)

INDEX_SUFFIX = ".index.jsonl"

# WARC fields copied into the index, so that records can be filtered without opening archives.
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, "
    "declared_digest string, declared_bytes bigint, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 4
) -> DataFrame:
    """Rewrite the archives in the ``path`` column into ``output_dir``, each with a sidecar index.

    Returns ``source, path, records, error`` for each. A source may be single-member gzip,
    multi-member gzip or uncompressed; its records are copied byte for byte, in bounded memory. For
    a corrupt archive, complete records before the corruption are kept and ``error`` gives the
    reason. An index is published only after its archive, and existing files are not overwritten.

    Null paths are skipped and duplicate paths are read once. An empty file produces an empty
    archive. Other columns are ignored, and empty input returns no rows.
    """
    location = Location(archives.sparkSession, output_dir)
    location.make_folder()
    target = location.full_path
    sources = archives.select(F.col("path").cast("string")).dropna().distinct()

    def normalise_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for (source,) in tuples(batch):
                yield [
                    [value]
                    for value in (source, *_normalise_archive(source, target, level))
                ]

    partitioned_sources = sources.repartitionByRange(max(sources.count(), 1), "path")
    schema = "source string, path string, records bigint, error string"
    return materialize(map_batches(partitioned_sources, normalise_batches, schema))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``path, offset, length, record_id, record_type, url`` for each indexed record."""
    entries = spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = F.concat(
        F.lit(f"{Location(spark, archive_dir).full_path}/"), "archive"
    ).alias("path")
    return entries.select(path, "offset", "length", *_INDEXED_FIELDS)


def fetch_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``, which may be filtered or partitioned in any way.

    ``payload`` is the record's content without its HTTP header, and is empty for a revisit record.
    ``declared_digest`` and ``declared_bytes`` come from the headers and describe the full payload.
    """

    def fetch_batches(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        entries = (entry for batch in batches for entry in tuples(batch))
        for path, archive_entries in groupby(entries, itemgetter(0)):
            with open_file(path) as archive:
                for _, offset, length in archive_entries:
                    record = records.decompress_member(archive.read_at(length, offset))
                    rows.append(_record_to_row(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BLOCK_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        yield list(zip(*rows))

    return map_batches(
        index.select("path", "offset", "length"), fetch_batches, _RECORD_SCHEMA
    )


def _normalise_archive(
    source: str, output_dir: str, level: int
) -> tuple[str, int, str | None]:
    """Rewrite one archive. A source path hash prevents name collisions across directories."""
    stem = re.sub(r"^[._]+|(\.warc)?(\.gz)?$", "", source.rpartition("/")[2])
    name = f"{stem}-{xxh3_64_hexdigest(source.encode())}.warc.gz"
    n_records, valid_bytes, error = 0, 0, None
    with open_file(source) as raw, draft_in(output_dir) as archive, draft_in(
        output_dir
    ) as index:
        is_gzip = raw.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        raw.seek(0)
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb") if is_gzip else io.BufferedReader(raw)
        )
        try:
            for entry in _copy_members(stream, archive.stream, level):
                index.stream.write(
                    json.dumps({"archive": name} | entry).encode() + b"\n"
                )
                n_records, valid_bytes = (
                    n_records + 1,
                    entry["offset"] + entry["length"],
                )
        except (
            records.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            error = str(exc)
            archive.truncate(valid_bytes)
        archive.publish(name)
        index.publish(name + INDEX_SUFFIX)
    return f"{output_dir}/{name}", n_records, error


def _copy_members(stream: BinaryIO, archive: BinaryIO, level: int) -> Iterator[dict]:
    """Append each record to the archive, and yield its index entry."""
    while header := records.read_header(stream):
        offset = archive.tell()
        records.copy_as_member(stream, header, archive, level)
        fields = {
            name: header.fields.get(field) for name, field in _INDEXED_FIELDS.items()
        }
        yield {"offset": offset, "length": archive.tell() - offset} | fields


def _record_to_row(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    header = records.read_header(stream)
    payload = stream.read(header.block_bytes)
    declared_bytes = header.block_bytes
    if header.fields.get("content-type", "").lower().startswith("application/http"):
        body_start = _HTTP_HEAD_END.search(payload).end()
        http_fields = records.parse_fields(payload[:body_start])
        payload = payload[body_start:]
        declared_bytes = records.parse_content_length(http_fields.get("content-length"))
    field_names = (*_INDEXED_FIELDS.values(), "warc-refers-to", "warc-payload-digest")
    return *(header.fields.get(name) for name in field_names), declared_bytes, payload
