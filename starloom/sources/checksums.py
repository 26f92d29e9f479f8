"""Compute SHA-256 checksums of a store's Parquet files, chunk by chunk on the executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.expressions import alias_columns
from starloom.session import register_pickle_by_value, stage
from starloom.sources.pieces import (
    FILE_ID,
    WHOLE_FILE_BYTES,
    Chunk,
    FileRange,
    map_ranges,
)
from starloom.sources.store import TableStore

register_pickle_by_value(__name__)

# Every Parquet page starts with this byte, so splitting on it limits each segment to one page.
PAGE_START = "\x15"
PARQUET_FILES = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}


def file_checksums(store: TableStore) -> DataFrame:
    """Return the table, name, size, SHA-256 and path of every Parquet file in a store.

    Hashing is sequential, so each file is one task. Files are streamed and can be of any size.
    """
    spark = store.spark
    schema = "file bigint, sha256 string"
    digests_df = map_ranges(
        spark, store.root, PAGE_START, WHOLE_FILE_BYTES, digest, schema, **PARQUET_FILES
    )
    files_df = spark.read.load(store.root, "binaryFile", **PARQUET_FILES)
    files_df = files_df.select("path", "length", *alias_columns(file=FILE_ID))
    return files_df.join(stage(digests_df, session=spark), "file", "left").select(
        *alias_columns(
            table_name="regexp_extract(path, '/([^/=]+?)([.]v[0-9]+)?(/[^/]+=[^/]*)*/[^/]+$', 1)",
            file_name="substring_index(path, '/', -1)",
            size_bytes="length",
            sha256="sha256",
            file_path="path",
        )
    )


def digest(whole: FileRange, chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    """Hash the chunks of one file. Raises ``OSError`` if they do not cover the entire file."""
    hasher = hashlib.sha256()
    remaining_bytes = whole.size
    for chunk in chunks:
        content = chunk.data[:remaining_bytes]
        hasher.update(content)
        remaining_bytes -= len(content)
    if remaining_bytes:
        raise OSError(
            f"{remaining_bytes} of the {whole.size} bytes of a file could not be read."
        )
    yield pa.record_batch({"file": [whole.file], "sha256": [hasher.hexdigest()]})
