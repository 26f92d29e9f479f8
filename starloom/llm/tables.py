"""Corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including any columns not listed in ``SCHEMAS``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def compute_table_signature(
    spark: SparkSession, data_dir: str, name: str
) -> int | None:
    """Hash a table's file paths, sizes and modification times without reading file contents."""
    path = files.join(data_dir, f"{name}.parquet")
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
