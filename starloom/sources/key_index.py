"""A key index for change sets, used to find the files that may contain given keys.

A large change set is partitioned into ranges by key hash prefix, so each key maps to a single
directory. Each range has a Bloom filter that rules out nearly all absent keys, such as new ones.
The filters are stored as Parquet tables with one row per block of bits. They are built with an
aggregation and probed with a join, so no single machine has to hold them all.

Within a range, rows are sorted into slices by the low bits of the hash. A batch with a few keys in
every range still opens every file, but Parquet skips the pages of the other slices.

A large batch has keys in every slice. In that case, a Bloom filter built from the batch's own keys
drops non-matching stored rows at read time, before they can be shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import files
from starloom.functions.expressions import literal, alias_columns, sql_in, quoted
from starloom.session import scratch_scope, stage

# Approximate maximum rows per range. A change set that fits in one range is not indexed.
RANGE_ROWS = 1 << 18
# Each key sets one bit in every 64-bit word of its block. These sizes use 4 to 8 bytes per key and
# give a false positive rate of at most about 1 in 40,000.
BLOCK_WORDS, BLOCK_KEYS = 8, 16
WORDS = [f"word_{word}" for word in range(BLOCK_WORDS)]
FILTER_SCHEMA = (
    f"folder string, block_bits int, block bigint, {' bigint, '.join(WORDS)} bigint"
)
FILTERS = "_filters"
SLICE, SLICES, PAGE_ROWS = "_slice", 32, 1024
# A range is read in full if more slices are needed. Spark pushes down IN lists of up to ten values
# as individual predicates.
MAX_WANTED_SLICES = 10
# Probing the stored filters for one key costs about as much as reading this many rows.
PROBE_ROWS = 32
# A batch's filter is broadcast, so its bit array is capped at 16 MiB. Beyond four million keys,
# its false positive rate increases.
MAX_BATCH_BLOCK_BITS = 18


class Scan(NamedTuple):
    """Change set directories and the slices to read from each. No slices means a full scan."""

    folders: list[str]
    slices: tuple[int, ...] = ()

    @property
    def condition(self) -> str:
        """The SQL predicate on ``SLICE``. Rows from files written without slices always match."""
        return (
            f"{sql_in(SLICE, self.slices)} OR {SLICE} IS NULL"
            if self.slices
            else "true"
        )


@dataclass(frozen=True)
class KeyLayout:
    """The hash prefix lengths that determine a key's range and block within a change set.

    ``filled`` maps each partition to a hexadecimal bitmask of its non-empty ranges.
    """

    range_bits: int
    block_bits: int
    filled: Mapping[str, str]

    def folders(
        self, part: str, prefixes: Iterable[int], prefix_bits: int
    ) -> list[str]:
        """Return a partition's non-empty range directories that match the given hash prefixes."""
        has_rows = f"{int(self.filled[part], 16):0{1 << self.range_bits}b}"[::-1]
        range_ids = sorted(
            {prefix >> (prefix_bits - self.range_bits) for prefix in prefixes}
        )
        return [
            f"part={part}/key_range={range_id}"
            for range_id in range_ids
            if has_rows[range_id] == "1"
        ]


@dataclass(frozen=True)
class KeyIndex:
    """Writes and searches the change sets under ``root``, indexed by the typed key ``columns``."""

    spark: SparkSession
    root: str
    columns: StructType

    @staticmethod
    def pays_for(rows: int) -> bool:
        """Return whether an index lookup is faster than a full scan for this row count."""
        return rows > RANGE_ROWS

    @staticmethod
    def is_dense(keys: int, layouts: Iterable[KeyLayout]) -> bool:
        """Return whether a full scan of the change sets is faster than looking up this many keys."""
        capacity = sum(BLOCK_KEYS << layout.block_bits for layout in layouts)
        return keys > RANGE_ROWS and keys * PROBE_ROWS >= capacity

    def write(self, rows: DataFrame, size: int, folder: str) -> tuple[int, KeyLayout]:
        """Write about ``size`` rows partitioned by ``part`` and range, then their Bloom filters.

        Returns the row count and the layout. A range skewed by a hot key is written by multiple
        tasks.
        """
        range_bits = _required_bits(size, RANGE_ROWS)
        block_bits = _required_bits(size, BLOCK_KEYS)
        path = files.join(self.root, folder)
        partition_by = ["part", "key_range"]
        observation = Observation()
        index_exprs = {
            "key_range": _hash_prefix_sql(self._hash, range_bits),
            SLICE: _slice(self._hash),
        }
        indexed_df = rows.select("*", *alias_columns(**index_exprs))
        observed_df = indexed_df.hint("rebalance", *partition_by).observe(
            observation,
            *alias_columns(
                rows="count(*)", ranges="collect_set(concat(key_range, ' ', part))"
            ),
        )
        writer = observed_df.sortWithinPartitions(*partition_by, SLICE).write
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            path, partitionBy=partition_by
        )

        hashes_df = self.spark.read.schema(indexed_df.schema).parquet(path)
        hashes_df = hashes_df.select(*partition_by, *alias_columns(key_hash=self._hash))
        blocks_df = _build_bloom_blocks(hashes_df, block_bits, partition_by)
        folder_sql = (
            f"concat({literal(folder)}, '/part=', part, '/key_range=', key_range)"
        )
        blocks_df = blocks_df.select(
            "*", *alias_columns(folder=folder_sql, block_bits=literal(block_bits))
        )
        blocks_df.repartition(*partition_by).write.parquet(
            files.join(path, FILTERS), partitionBy=partition_by
        )

        masks = defaultdict(int)
        for range_id, part in (
            entry.split(" ", 1) for entry in observation.get["ranges"]
        ):
            masks[part] |= 1 << int(range_id)
        hex_masks = {part: f"{mask:x}" for part, mask in sorted(masks.items())}
        return observation.get["rows"], KeyLayout(range_bits, block_bits, hex_masks)

    def search(
        self, keys: DataFrame, layouts: Mapping[tuple[str, str], KeyLayout]
    ) -> list[Scan]:
        """Return the scans that cover all ``keys``, given layouts keyed by change set and part.

        Only the Bloom filters for the keys' ranges are read. The driver collects a directory name
        and slice IDs per range, never the keys themselves. The scans do not overlap.
        """
        prefix_bits = max(layout.range_bits for layout in layouts.values())
        with scratch_scope(self.spark):
            hashes_df = stage(
                keys.select(*alias_columns(key_hash=self._hash)).distinct()
            )
            prefixes = _collect_distinct_values(
                hashes_df.selectExpr(_hash_prefix_sql("key_hash", prefix_bits))
            )
            filter_paths = [
                files.join(self.root, change_set, FILTERS, folder)
                for (change_set, part), layout in layouts.items()
                for folder in layout.folders(part, prefixes, prefix_bits)
            ]
            if not filter_paths:
                return []
            distinct_block_bits = sorted(
                {layout.block_bits for layout in layouts.values()}
            )
            probes_df = hashes_df.selectExpr(
                "key_hash", f"explode({literal(distinct_block_bits)}) AS block_bits"
            )
            probes_df = probes_df.select(
                "*", *alias_columns(block=_hash_prefix_sql("key_hash", "block_bits"))
            )
            filters_df = self.spark.read.schema(FILTER_SCHEMA).parquet(*filter_paths)
            hits_df = filters_df.join(probes_df, ["block_bits", "block"]).where(
                _might_contain_sql("key_hash", WORDS)
            )
            slice_aggs = alias_columns(
                slices=f"sort_array(collect_set({_slice('key_hash')}))"
            )
            return plan_scans(
                dict(hits_df.groupBy("folder").agg(*slice_aggs).collect())
            )

    def sift(self, rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
        """Prefilter ``rows`` with a broadcast Bloom filter built from about ``size`` keys.

        The result may include false positives. ``rows`` is not shuffled.
        """
        block_bits = min(_required_bits(size, BLOCK_KEYS), MAX_BATCH_BLOCK_BITS)
        word_columns = [f"_{word}" for word in WORDS]
        blocks_df = _build_bloom_blocks(
            keys.select(*alias_columns(key_hash=self._hash)), block_bits
        )
        join_condition = f"{_hash_prefix_sql('_key_hash', block_bits)} = _block AND {_might_contain_sql('_key_hash', word_columns)}"
        hashed_df = rows.select("*", *alias_columns(_key_hash=self._hash))
        candidates_df = hashed_df.join(
            F.broadcast(blocks_df.toDF("_block", *word_columns)), F.expr(join_condition)
        )
        return candidates_df.drop("_key_hash", "_block", *word_columns)

    @property
    def _hash(self) -> str:
        casts = (
            f"CAST({quoted(c.name)} AS {c.dataType.simpleString()})"
            for c in self.columns
        )
        return f"xxhash64({', '.join(casts)})"


def plan_scans(wanted: Mapping[str, Sequence[int]]) -> list[Scan]:
    """Plan at most ``SLICES + 1`` scans that cover the requested slices of each directory.

    Directories are grouped by slice set or by individual slice, whichever yields fewer scans.
    """
    full_scan_folders = []
    by_slice_set = defaultdict(list)
    by_slice = defaultdict(list)
    for folder, slices in sorted(wanted.items()):
        if len(slices) > MAX_WANTED_SLICES:
            full_scan_folders.append(folder)
            continue
        by_slice_set[tuple(slices)].append(folder)
        for slice_id in slices:
            by_slice[(slice_id,)].append(folder)
    partial_scans = [
        Scan(folders, slices)
        for slices, folders in min(by_slice_set, by_slice, key=len).items()
    ]
    return (
        [Scan(full_scan_folders), *partial_scans]
        if full_scan_folders
        else partial_scans
    )


def _build_bloom_blocks(
    hashes: DataFrame, block_bits: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ``key_hash`` column into Bloom filter blocks, with one filter per group."""
    word_aggs = {
        word: f"bit_or({_bit_mask_sql('key_hash', index)})"
        for index, word in enumerate(WORDS)
    }
    return hashes.groupBy(
        *group_by, *alias_columns(block=_hash_prefix_sql("key_hash", block_bits))
    ).agg(*alias_columns(**word_aggs))


def _might_contain_sql(key_hash: str, words: Sequence[str]) -> str:
    return " AND ".join(
        f"{word} & {_bit_mask_sql(key_hash, index)} != 0"
        for index, word in enumerate(words)
    )


def _bit_mask_sql(key_hash: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({key_hash}), {6 * word}) & 63))"


def _slice(key_hash: str) -> str:
    return f"int({key_hash} & {SLICES - 1})"


def _required_bits(count: int, bucket_size: int) -> int:
    """Return the minimum bits (at least one) to address enough buckets for ``count`` items."""
    return max(1, (max(count - 1, 0) // bucket_size).bit_length())


def _hash_prefix_sql(key_hash: str, bits: int | str) -> str:
    return f"shiftrightunsigned({key_hash}, 64 - {bits})"


def _collect_distinct_values(column: DataFrame) -> list:
    return sorted(value for (value,) in column.distinct().collect())
