"""Split CSV files with multiline quoted fields into records in parallel.

A line break ends a record unless it is inside a quoted field. An even-length run of quotes leaves
the quote state unchanged. An odd-length run after a separator or line break toggles the state. Any
other odd-length run either closes the field or is literal text, as in ``5" disk``, so it resets the
state to unquoted. The state at any byte is thus the parity of the toggles since the last reset.

The first pass computes each byte range's end state for both possible start states. Chaining these
determines which ranges start inside a quoted field. The second pass splits all ranges into records
in parallel. Only records that span a range boundary are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import alias_columns
from starloom.session import register_pickle_by_value, stage
from starloom.sources.pieces import Chunk, FileRange, map_ranges

register_pickle_by_value(__name__)

QUOTE, CR, LF = b'"\r\n'
# Spark's single-record CSV parser treats this character as a line break.
RESERVED = "\uffff".encode()
# A fragment continues a record from an earlier range, is a complete record, or starts a new one.
CONTINUES, WHOLE, OPENS = range(3)
STATES_SCHEMA = "file bigint, start bigint, crlf boolean, ends array<bigint>, regular array<boolean>"
PARTS_SCHEMA = "file bigint, start bigint, kind bigint, part binary"


def split_records(
    spark: SparkSession, path: str, range_bytes: int, separator: str = ","
) -> DataFrame | None:
    """Split UTF-8 CSV files into rows of ``file`` (the ``FILE_ID``) and ``record`` (the text).

    Headers, empty lines and line terminators are dropped. Returns ``None`` if a quoted field is
    unterminated or continues after its closing quote, or if a bare carriage return ends a record.
    Such files can only be parsed sequentially from the start.
    """
    scan_fn = partial(_scan_quote_states, ord(separator))
    # Safe to collect: there is one row per range, and the driver already tracks every range.
    ranges = sorted(
        map_ranges(spark, path, "\n", range_bytes, scan_fn, STATES_SCHEMA).collect()
    )
    quoted_starts, file_states = set(), {}
    for row in ranges:
        in_quotes = file_states.get(row.file, 0)
        if not row.regular[in_quotes]:
            return None
        if in_quotes:
            quoted_starts.add((row.file, row.start))
        file_states[row.file] = row.ends[in_quotes]
    if any(file_states.values()):
        return None
    split_fn = partial(
        _split_records,
        ord(separator),
        quoted_starts,
        {row.file for row in ranges if row.crlf},
    )
    fragments_df = stage(
        map_ranges(spark, path, "\n", range_bytes, split_fn, PARTS_SCHEMA),
        "kind",
        spark,
    )

    record_no = (
        f"count_if(kind = {OPENS}) OVER (PARTITION BY file ORDER BY start, kind)"
    )
    reassembled_df = (
        fragments_df.where(f"kind != {WHOLE}")
        .select(
            "file",
            *alias_columns(
                number=record_no, part="struct(start, string(part) AS text)"
            ),
        )
        .groupBy("file", "number")
        .agg(*alias_columns(line="array_join(sort_array(collect_list(part)).text, '')"))
    )
    complete_df = fragments_df.where(f"kind = {WHOLE}").selectExpr(
        "file", "string(part) AS line"
    )
    lines_df = complete_df.union(reassembled_df.select("file", "line")).where(
        "octet_length(line) > 1"
    )
    record_expr = "string(substr(binary(line), 1, octet_length(line) - 1))"
    return lines_df.select("file", *alias_columns(record=record_expr))


class QuoteRuns(NamedTuple):
    """Runs of consecutive quotes in a chunk, and whether each can open or close a quoted field."""

    starts: np.ndarray
    is_odd: np.ndarray
    may_open: np.ndarray
    may_close: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, separator: int) -> QuoteRuns:
        """Find the quote runs in a chunk.

        A chunk both follows and ends with a line break, so wrapping around to index -1 is safe.
        """
        quotes = np.flatnonzero(data == QUOTE)
        starts = quotes[data[quotes - 1] != QUOTE]
        ends = quotes[data[quotes + 1] != QUOTE]
        may_open = np.isin(data[starts - 1], [separator, LF])
        may_close = np.isin(data[ends + 1], [separator, LF, CR])
        return cls(starts, (ends - starts) % 2 == 0, may_open, may_close)

    def before(self, offsets: np.ndarray | int) -> np.ndarray:
        """Return the number of runs before each byte offset, which is its index into ``states``."""
        return np.searchsorted(self.starts, offsets)

    def states(self, in_quotes: int) -> np.ndarray:
        """Return the quote state at the start of the chunk and after each run."""
        toggles = np.cumsum(np.append(in_quotes, self.is_odd & self.may_open))
        is_reset = np.append(False, self.is_odd & ~self.may_open)
        return (toggles - np.maximum.accumulate(toggles * is_reset)) % 2

    def close_at_edges(self, states: np.ndarray) -> bool:
        """Return whether every closing quote is the last byte of its field."""
        is_closing = np.where(states[:-1], self.is_odd, self.may_open & ~self.is_odd)
        return bool(self.may_close[is_closing].all())


def _scan_quote_states(
    separator: int, where: FileRange, chunks: Iterator[Chunk]
) -> Iterator[pa.RecordBatch]:
    """Compute a range's final quote state and validity for both possible start states."""
    crlf = False
    end_states = [0, 1]
    is_valid = [True, True]
    for chunk_index, (data, ends) in enumerate(chunks):
        runs = QuoteRuns.of(data, separator)
        cr_offsets = np.flatnonzero(data == CR)
        if where.start == 0 and chunk_index == 0:
            header = data[: ends[0]].tobytes()
            crlf = header.endswith(b"\r\n")
            is_multiline = runs.states(0)[runs.before(ends[0])]
            is_valid = [
                bool(header.strip())
                and header.count(QUOTE) % 2 == 0
                and not is_multiline
            ] * 2
        runs_before_bare_cr = runs.before(cr_offsets[data[cr_offsets + 1] != LF])
        is_readable = RESERVED not in data.tobytes()
        for start_state in (0, 1):
            states = runs.states(end_states[start_state])
            is_valid[start_state] &= bool(
                is_readable
                and runs.close_at_edges(states)
                and states[runs_before_bare_cr].all()
            )
            end_states[start_state] = int(states[-1])
    metadata = {"file": where.file, "start": where.start, "crlf": crlf}
    yield pa.RecordBatch.from_pylist(
        [metadata | {"ends": end_states, "regular": is_valid}]
    )


def _split_records(
    separator: int,
    opened: Set[tuple[int, int]],
    crlf_files: Set[int],
    where: FileRange,
    chunks: Iterator[Chunk],
) -> Iterator[pa.RecordBatch]:
    """Yield a range's complete records and the fragments of records that span its boundaries."""

    def build_batch(kind: int, values: pa.Array) -> pa.RecordBatch:
        if where.file in crlf_files:
            values = pc.replace_substring(values, "\r\n", "\n")
        metadata = (
            np.full(len(values), value) for value in (where.file, where.start, kind)
        )
        return pa.record_batch([*metadata, values], ["file", "start", "kind", "part"])

    in_quotes = int((where.file, where.start) in opened)
    kind, is_header, pending = CONTINUES if in_quotes else WHOLE, where.start == 0, b""
    for data, ends in chunks:
        runs = QuoteRuns.of(data, separator)
        states = runs.states(in_quotes)[runs.before(ends)]
        in_quotes = states[-1]
        ends = ends[states == 0].astype(np.int32)
        if len(ends):
            if not is_header:
                yield build_batch(kind, pa.array([pending + data[: ends[0]].tobytes()]))
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
            yield build_batch(
                WHOLE, pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)
            )
            kind, is_header, pending, data = WHOLE, False, b"", data[ends[-1] :]
        pending += data.tobytes()
    if pending:
        yield build_batch(OPENS if kind == WHOLE else CONTINUES, pa.array([pending]))
