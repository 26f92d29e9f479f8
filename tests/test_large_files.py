"""Tests for files too large for a single binary value or task, using synthetic edge-case data."""

import csv
import hashlib
import io
import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.functions.expressions import literal
from starloom.sources import formats
from starloom.sources.checksums import file_checksums
from starloom.sources.csv_ranges import QuoteRuns, split_records
from starloom.sources.formats import read_csv, read_files
from starloom.sources.store import TableStore
from tests.compare import collect_sorted_rows


@pytest.fixture
def tiny_limits(settings):
    """Set the partition, Arrow batch and binary value limits far below the test file sizes."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.sources.binaryFile.maxLength": "10",
        }
    )


def test_checksums_match_hashlib_for_files_over_binary_size_limit(
    spark, tmp_path, tiny_limits
):
    store = TableStore(spark, tmp_path)
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "xxhash64(id)", "id % 2 || ' x' AS part"
    )
    store.write("facts", df, partition_by=["part"])
    store.write("report", spark.range(2), "csv")
    for i, content in enumerate([b"\x15", b"\x15\x15a\r\n\xff\x15", b"no delimiter"]):
        (tmp_path / "facts" / f"odd-{i}.parquet").write_bytes(content)
    actual = {
        Path(unquote(urlparse(row.file_path).path)): (
            row.table_name,
            row.size_bytes,
            row.sha256,
        )
        for row in file_checksums(store).collect()
    }
    assert actual == {
        path: (
            "facts",
            path.stat().st_size,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in tmp_path.rglob("*.parquet")
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4000"


def write_csv(path, seed, **dialect):
    rng = random.Random(seed)
    fragments = [
        "a",
        "é😀",
        " ",
        ",",
        ";",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        '\n1,"x"\n',
        "#",
    ]
    rows = [
        [n, "".join(rng.choices(fragments, k=rng.randrange(12))), "z"]
        for n in range(300)
    ]
    rows[150][1] = "a value that covers several ranges\n" * 300
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows([["n", "some text", "end"], *rows, []])
    return rows


@pytest.mark.parametrize(("separator", "line_end"), [(",", "\n"), (";", "\r\n")])
def test_split_multiline_csv_matches_single_task_read(
    spark, tmp_path, tiny_limits, separator, line_end
):
    dialect = {"delimiter": separator, "lineterminator": line_end}
    written_rows = [
        row for n in (1, 2) for row in write_csv(tmp_path / f"{n}.csv", n, **dialect)
    ]
    unterminated_file = tmp_path / "2.csv"
    unterminated_file.write_bytes(unterminated_file.read_bytes().rstrip())
    split_df = read_csv(spark, tmp_path, sep=separator)
    unsplit_df = read_files(spark, tmp_path, "csv", sep=separator)
    assert len(split_df.inputFiles()) > 8
    assert split_df.columns == unsplit_df.columns
    actual = collect_sorted_rows(split_df)
    assert actual == collect_sorted_rows(unsplit_df) and len(actual) == len(
        written_rows
    )


@given(st.lists(st.text('a,"\n', max_size=14), min_size=30, max_size=30))
def test_quote_runs_match_stdlib_csv_record_boundaries(samples):
    for text in (sample + "\n" for sample in samples):
        data = np.frombuffer(text.encode(), np.uint8)
        runs = QuoteRuns.of(data, ord(","))
        states, reader = runs.states(0), csv.reader(io.StringIO(text), strict=True)
        try:
            record_end_lines = [reader.line_num for _ in reader]
        except csv.Error:
            assert states[-1] or not runs.close_at_edges(states)
        else:
            in_quotes = states[runs.before(np.flatnonzero(data == ord("\n")))]
            assert (np.flatnonzero(in_quotes == 0) + 1).tolist() == record_end_lines
            assert runs.close_at_edges(states)


def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path, tiny_limits):
    rng = random.Random(5)
    fields = [
        '5" disk',
        'a "b"',
        '3"',
        'x""',
        '"a\nb"',
        '"\n5"",\n"',
        '","',
        ' "open',
        "plain",
    ]
    lines = [",".join([str(n), *rng.choices(fields, k=3)]) for n in range(1500)]
    text = "\n".join(["n,a,b,c", *lines, ""])
    (tmp_path / "inches.csv").write_text(text)
    split_df = read_csv(spark, tmp_path)
    assert len(split_df.inputFiles()) > 8
    expected = sorted(map(tuple, list(csv.reader(io.StringIO(text)))[1:]))
    assert (
        collect_sorted_rows(split_df)
        == collect_sorted_rows(read_files(spark, tmp_path, "csv"))
        == expected
    )


@pytest.mark.parametrize(
    "odd", ['9,"5" disk\n1,"3" disk\n', '9,"never closed\n', "9,a\r10,b\n"]
)
def test_nonstandard_csv_files_are_not_split(spark, tmp_path, odd):
    (tmp_path / "odd.csv").write_bytes(("n,text\n" + '1,"a\nb"\n' * 600 + odd).encode())
    assert split_records(spark, tmp_path, 4000) is None


def test_unsplittable_csv_is_still_read(spark, tmp_path, tiny_limits, monkeypatch):
    rows = write_csv(tmp_path / "1.csv", 1)
    monkeypatch.setattr(formats, "split_records", lambda *_: None)
    assert read_csv(spark, tmp_path, multi_line=True).count() == len(rows)


@pytest.mark.parametrize(
    "line_break", ["", "\n", "\r", "\r\n"], ids=["none", "LF", "CR", "CRLF"]
)
def test_stored_csv_is_read_by_multiple_tasks(spark, tmp_path, tiny_limits, line_break):
    values_sql = literal(
        [None, "", " a ", 'say "hi", \\', "#é😀", f'1,"x"{line_break}2,y{line_break}']
    )
    df = spark.range(600, numPartitions=1).selectExpr(
        f"{values_sql}[int(id % 6)] AS `some text`",
        "id",
        "CAST(nullif(id, 7) / 4 AS decimal(18, 2)) AS amount",
        "date_add(DATE'2025-01-01', int(id)) AS day",
        "TIMESTAMP_NTZ'2025-03-09 02:30:00.000001' AS moment",
    )
    store = TableStore(spark, tmp_path)
    store.write("notes", df, "csv")
    stored_df = store["notes"]
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert stored_df.dtypes == df.dtypes
    unsplit_df = read_files(spark, store.folder("notes"), "csv", df.schema)
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(unsplit_df)
        == collect_sorted_rows(df.replace("", None))
    )


def test_stored_csv_preserves_whitespace_only_values(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("notes", table("text string", [(" ",), ("a",)]), "csv")
    assert collect_sorted_rows(store["notes"]) == [(" ",), ("a",)]


def test_partitioned_csv_preserves_line_breaks(spark, tmp_path, tiny_limits):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id % 2 AS part", r"id || '\n' AS text"
    )
    store = TableStore(spark, tmp_path)
    store.write("notes", df, "csv", partition_by=["part"])
    assert collect_sorted_rows(store["notes"]) == collect_sorted_rows(df)


@pytest.mark.parametrize(("name", "is_split"), [("the place", True), ("length", False)])
def test_large_partitioned_csv_files_are_split_when_possible(
    spark, tmp_path, tiny_limits, name, is_split
):
    df = spark.range(2400, numPartitions=1).selectExpr(
        f"{literal(['007', 'a/b=c%+', None])}[int(id % 3)] AS `{name}`",
        r"'line ' || id || '\n' AS text",
        "DATE'2025-01-01' AS day",
        "id",
    )
    store = TableStore(spark, tmp_path)
    store.write("notes", df, "csv", partition_by=["day", name])
    stored_df = store["notes"]
    assert (len(stored_df.inputFiles()) > 8) == is_split
    assert stored_df.dtypes == df.dtypes and collect_sorted_rows(
        stored_df
    ) == collect_sorted_rows(df)
    table_dir = store.folder("notes")
    assert collect_sorted_rows(read_csv(spark, table_dir)) == collect_sorted_rows(
        read_files(spark, table_dir, "csv")
    )
