"""Derive metadata (WAT) and plain-text (WET) records from the responses in web archives.

Each response produces a ``metadata`` record with its headers, digests, title and links as JSON, and
a ``conversion`` record with its visible text. Both reference the response, and the metadata record
also references the conversion. Record ids are derived deterministically from the response, so task
retries are idempotent. No shuffle is required.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.llm.batches import (
    CHUNK_BYTES,
    parse_arrow_struct,
    limit_arrow_batches,
    make_text_udf,
    iter_text_slices,
)
from starloom.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    to_plain_text,
    tokenize_html,
)
from starloom.llm.warc_format import (
    MAX_UNPACKED_BYTES,
    RECORD_END,
    Message,
    decode_response_text,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
    split_archive,
)
from starloom.session import run_concurrently

DERIVATIVES_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string,
    warc_date string, block_digest string, source_payload_digest string, source_intact boolean,
    problem string, record binary"""
HTML_TYPES = ("text/html", "application/xhtml+xml")
# The URL attribute of each element that is treated as a link.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
GZIP_MEMBER_END = b"\0"


def derive_records(
    records: DataFrame, max_decompressed_bytes: int | None = MAX_UNPACKED_BYTES
) -> DataFrame:
    """Derive ``DERIVATIVES_SCHEMA`` rows from the WARC records in the binary column ``record``.

    Each response produces a metadata row, plus a conversion row if it is HTML or plain text, even
    when empty. Other record types are skipped. Source digests are passed through unchanged, or
    computed if missing; ``source_intact`` reports whether the declared digests match the content.

    Bad records never fail the job. A null or incomplete record produces one row with only
    ``problem`` set. An undecodable body produces a metadata row with ``problem`` set. Missing
    fields stay missing, except that a response without an id gets a content-based one. Records are
    neither deduplicated nor truncated, other columns are ignored, and empty input produces empty
    output.

    A body that decompresses to more than ``max_decompressed_bytes`` is reported in ``problem``.
    Pass ``None`` to disable the limit.
    """
    schema = pa.schema(parse_arrow_struct(DERIVATIVES_SCHEMA))

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["record"], CHUNK_BYTES):
                raw_records = batch["record"][row_slice].fill_null(b"").to_pylist()
                derived = [
                    row
                    for data in raw_records
                    for row in build_derivatives(data, max_decompressed_bytes)
                ]
                yield pa.RecordBatch.from_pylist(derived, schema)

    limit_arrow_batches(records.sparkSession)
    return records.select("record").mapInArrow(derive_batches, DERIVATIVES_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, record)`` for all records in the ``.gz`` and ``.warc`` files under ``path``.

    Gzipped archives, as written by crawlers, are streamed and can be any size. Uncompressed ones
    are loaded whole, which Spark limits to 2 GB. A corrupt file fails the job with an error that
    includes its path.
    """

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for file_path, chunks in groupby(rows, itemgetter(0)):
            try:
                for records in _chunk_records(
                    split_archive(chunk.as_py() for _, chunk in chunks)
                ):
                    paths = pa.repeat(file_path, len(records))
                    yield pa.record_batch({"path": paths, "record": records})
            except ValueError as error:
                raise ValueError(f"{file_path} is damaged: {error}") from error

    # Spark never splits a gzipped file, so one task gets all its lines, in order and byte for byte.
    gzip_lines = spark.read.text(
        path,
        lineSep=RECORD_END.decode(),
        pathGlobFilter="*.gz",
        recursiveFileLookup=True,
    )
    warc_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    line = F.concat(F.col("value").cast("binary"), F.lit(RECORD_END))
    chunks = warc_files.select("path", "content").union(
        gzip_lines.select("_metadata.file_path", line)
    )
    return chunks.mapInArrow(split_records, "path string, record binary")


def write_derivatives(derivatives: DataFrame, path: str) -> None:
    """Write derived records to a new directory as ``.warc.gz`` archives, partitioned by type.

    Each record is a separate gzip member, as the WARC standard recommends, so that it can be
    indexed and fetched by offset. Rows with a null record are skipped.
    """
    spark = derivatives.sparkSession
    # The text writer passes bytes through unchanged and commits the output of retried tasks safely.
    member = make_text_udf(_compress_records, "binary")("record").cast("string")
    rows = derivatives.where("record IS NOT NULL").select("warc_type", member)
    rows.write.partitionBy("warc_type").text(path, "none", GZIP_MEMBER_END.decode())
    partition_dirs = (files.join(path, name) for name in files.list_names(spark, path))
    part_files = [
        files.join(directory, name)
        for directory in partition_dirs
        for name in files.list_names(spark, directory)
    ]
    renames = {part: f"{part.removesuffix('.txt')}.warc.gz" for part in part_files}
    run_concurrently(
        spark, [partial(files.rename, spark, *pair) for pair in renames.items()]
    )


def build_derivatives(
    data: bytes, max_bytes: int | None = MAX_UNPACKED_BYTES
) -> list[dict[str, Any]]:
    """Build the ``derive_records`` output rows for a single record."""
    try:
        source = parse_record(data)
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type", "").lower() != "response":
        return []

    if source.body.startswith(b"HTTP/"):
        response = parse_message(source.body)
    else:
        response = Message(
            "", [("Content-Type", source.get("Content-Type", ""))], source.body
        )
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = set(
        map(
            digest_matches, (block_digest, payload_digest), (source.body, response.body)
        )
    )
    source_info = {
        "refers_to": source.get("WARC-Record-ID") or _make_record_id(digest(data)),
        "target_uri": source.get("WARC-Target-URI", "").strip("<>") or None,
        "warc_date": source.get("WARC-Date"),
        "source_payload_digest": payload_digest or digest(response.body),
        "source_intact": (
            None if digest_checks == {None} else False not in digest_checks
        ),
    }
    try:
        text, page_metadata = _parse_body(response, max_bytes)
    except ValueError as error:
        text, page_metadata, source_info["problem"] = None, None, str(error)

    conversions = (
        []
        if text is None
        else [_build_derivative("conversion", "text/plain", text, source_info)]
    )
    metadata = {
        "warc": {
            "version": source.first_line,
            "headers": source.fields,
            "block_digest": block_digest or digest(source.body),
        },
        "http": {
            "status_line": response.first_line,
            "headers": response.fields,
            "payload_length": len(response.body),
            "payload_digest": source_info["source_payload_digest"],
        },
        "html": page_metadata,
    }
    conversion_id = conversions[0]["record_id"] if conversions else None
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    return [
        _build_derivative(
            "metadata", "application/json", metadata_json, source_info, conversion_id
        ),
        *conversions,
    ]


def _build_derivative(
    warc_type: str,
    media_type: str,
    content: str,
    source_info: dict[str, Any],
    concurrent_to: str | None = None,
) -> dict[str, Any]:
    block = content.encode()
    block_digest = digest(block)
    record_id = _make_record_id(
        f"{warc_type} {source_info['refers_to']} {block_digest}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_info["warc_date"],
        "WARC-Target-URI": source_info["target_uri"],
        "WARC-Refers-To": source_info["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": f"{media_type}; charset=utf-8",
    }
    record_info = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return source_info | record_info | {"record": format_record(fields, block)}


def _compress_records(records: pa.Array) -> pa.Array:
    """Gzip each record separately and strip the ``GZIP_MEMBER_END`` that the writer adds back."""
    compress = partial(gzip.compress, compresslevel=6, mtime=0)
    members = map(compress, records.to_pylist())
    terminated = (
        data if data.endswith(GZIP_MEMBER_END) else data + compress(b"")
        for data in members
    )
    return pa.array(
        [data.removesuffix(GZIP_MEMBER_END) for data in terminated], pa.binary()
    )


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _parse_body(
    response: Message, max_bytes: int | None
) -> tuple[str | None, dict[str, Any] | None]:
    """Return a response's text and HTML metadata, each ``None`` where not applicable."""
    media_type = response.get("Content-Type", "").partition(";")[0].strip().lower()
    if (
        media_type in HTML_TYPES
        or not media_type
        and response.body.lstrip().startswith(b"<")
    ):
        return _parse_page(decode_response_text(response, max_bytes))
    return (
        decode_response_text(response, max_bytes)
        if media_type == "text/plain"
        else None
    ), None


def _parse_page(html: str) -> tuple[str, dict[str, Any]]:
    """Extract a page's text (title and visible blocks, one per line) and its metadata and links."""
    metadata = {"title": None, "lang": None, "metas": [], "links": []}
    lines = []
    fragments = []
    anchor = None
    anchor_fragments = []
    for text, tag, is_closing, tag_data in tokenize_html(html):
        if text:
            fragments.append(text)
        if anchor:
            anchor_fragments.append(text)
            if tag in ("a", "html"):
                anchor["text"], anchor = to_plain_text(anchor_fragments), None
        if fragments and tag in BLOCK_TAGS:
            lines.append(to_plain_text(fragments))
            fragments = []
        if tag == "title":
            metadata["title"] = metadata["title"] or to_plain_text([tag_data])
        elif is_closing:
            continue
        elif tag == "html":
            metadata["lang"] = parse_attributes(tag_data).get("lang")
        elif tag == "meta":
            metadata["metas"].append(parse_attributes(tag_data))
        elif tag in LINK_ATTRIBUTES and (
            url := parse_attributes(tag_data).get(LINK_ATTRIBUTES[tag])
        ):
            metadata["links"].append({"tag": tag, "url": url})
            if tag == "a":
                anchor = metadata["links"][-1]
                anchor_fragments = []
    return "\n".join(filter(None, [metadata["title"], *lines])), metadata


def _chunk_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += len(record)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
