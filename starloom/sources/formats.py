"""Readers and writers for CSV, tab-separated, JSON Lines and Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom import files
from starloom.functions.expressions import literal, quoted
from starloom.session import stage
from starloom.sources.csv_ranges import split_records
from starloom.sources.pieces import FILE_ID

FileFormat = Literal["parquet", "csv", "json"]

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMES,
}

WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "csv": _CSV,
    "json": {"ignoreNullFields": "false", **_TIMES},
}
READ_OPTIONS = {"parquet": {}, "csv": {"multiLine": "true", **_CSV}, "json": _TIMES}

TSV_NULL = "\\N"


def read_files(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or directory. CSV without a schema yields string columns named by its header.

    Quoted CSV values may span lines, so each CSV file is read by a single task. For large files,
    use ``read_written_csv`` if this library wrote them and ``read_csv`` otherwise.
    """
    return spark.read.load(
        str(path), file_format, schema, **READ_OPTIONS[file_format] | options
    )


def has_line_break(schema: StructType) -> str:
    """Return a SQL predicate that is true for rows that span multiple lines as CSV."""
    string_columns = [
        quoted(field.name) for field in schema if isinstance(field.dataType, StringType)
    ]
    exprs = [*string_columns, literal("".join(schema.names))]
    return " OR ".join(
        rf"contains({expr}, '\{escape}')" for expr in exprs for escape in "nr"
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    """Read CSV written with ``WRITE_OPTIONS``, splitting large files across tasks.

    ``multi_line`` indicates whether any row matches ``has_line_break``. Large multiline files are
    split by quote parity, which triggers Spark jobs eagerly. As with any Spark CSV read, empty
    strings are read as null.
    """
    df = read_files(spark, path, "csv", schema, multiLine=str(multi_line).lower())
    split_df = _read_in_ranges(df, path, {}) if multi_line else None
    return df if split_df is None else split_df


def read_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header as string columns, in parallel even if there are few files.

    If ``multi_line`` is not set, a parallel scan detects multiline values by looking for a line
    with unbalanced quotes. Large multiline files are split by quote parity, which triggers Spark
    jobs eagerly. This also supports partition directories and quotes inside unquoted values. Files
    with malformed quoting, or that need options other than ``sep``, are parsed by one task each and
    then repartitioned for downstream processing.
    """
    lines_df = spark.read.text(str(path))
    if multi_line is None:
        quote_count_sql = """octet_length(value) - octet_length(replace(value, '"'))"""
        multi_line = not lines_df.where(f"({quote_count_sql}) % 2 = 1").isEmpty()
    df = read_files(spark, path, "csv", multiLine=str(multi_line).lower(), **options)
    if not multi_line:
        return df

    separator = options.get("sep", ",")
    is_splittable = options.keys() <= {"sep"} and len(separator.encode()) == 1
    if is_splittable and (split_df := _read_in_ranges(df, path, options)) is not None:
        return split_df
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def split_tab_separated(df: DataFrame, line: str, fields: Sequence[str]) -> DataFrame:
    """Replace a column of unquoted tab-separated lines with one string column per field.

    ``\\N`` and missing trailing fields become null. Empty fields remain empty strings.
    """
    # The explode stops Spark from re-evaluating the split for every downstream filter on a field.
    split_df = df.withColumn(line, F.explode(F.array(F.split(line, "\t"))))
    field_columns = {
        field: F.nullif(F.get(line, index), F.lit(TSV_NULL))
        for index, field in enumerate(fields)
    }
    return split_df.withColumns(field_columns).drop(line)


def _read_in_ranges(
    rows: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame | None:
    """Parse the source CSV of ``rows`` by byte range; return ``None`` if unsupported or unneeded."""
    spark = rows.sparkSession
    range_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if files.largest_file_bytes(spark, path) <= range_bytes:
        return None
    if (partitions_df := _partition_values(rows, path)) is None:
        return None
    if (
        records_df := split_records(spark, path, range_bytes, options.get("sep", ","))
    ) is None:
        return None
    data_schema = rows.schema[
        : len(rows.columns) - len(partitions_df.schema["folder"].dataType)
    ]
    parsed_fields = F.inline(
        F.array(F.from_csv("record", data_schema.toDDL(), _CSV | options))
    )
    if data_schema == rows.schema:
        return records_df.select(parsed_fields)
    return records_df.join(stage(partitions_df), "file").select(
        parsed_fields, "folder.*"
    )


def _partition_values(rows: DataFrame, path: str) -> DataFrame | None:
    """Return each ``file`` with a ``folder`` struct of the partition values in its path.

    The partition columns are the trailing columns of ``rows``. Returns ``None`` if one of their
    names collides with a reader's built-in column.
    """
    spark = rows.sparkSession
    binary_schema = spark.read.load(str(path), "binaryFile").schema
    builtin_fields = binary_schema[:4]
    partition_columns = spark.read.text(str(path)).columns[1:]
    partition_schema = rows.schema[len(rows.columns) - len(partition_columns) :]
    if (
        not partition_columns
        == binary_schema.names[len(builtin_fields) :]
        == partition_schema.names
    ):
        return None
    files_df = spark.read.load(
        str(path), "binaryFile", StructType([*builtin_fields, *partition_schema])
    )
    partition_sql = f"struct({', '.join(map(quoted, partition_columns))})"
    return files_df.selectExpr(f"{FILE_ID} AS file", f"{partition_sql} AS folder")
