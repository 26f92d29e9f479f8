"""CLI entry point: ``python -m starloom.llm <job> --input <folder> --output <new folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starloom.llm import queries, warc
from starloom.session import build_session

ARCHIVE_JOB = "warc_derivatives"


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a ready-made report as Parquet, or the derivatives of web archives as archives."""
    reports = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=[*reports, ARCHIVE_JOB])
    parser.add_argument(
        "--input", required=True, help="the folder of the tables or archives"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(arguments)

    spark = build_session()
    if args.job == ARCHIVE_JOB:
        derived_df = warc.derive_records(warc.read_archives(spark, args.input))
        warc.write_derivatives(derived_df, args.output)
    else:
        reports[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
