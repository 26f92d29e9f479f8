"""Test that relay routing delivers the same items as direct routing, in fewer rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import routing
from starloom.llm.distribution import Buckets
from starloom.llm.segments import as_lists, sizes_to_bounds, pack, unpack

RECORD = np.dtype([("number", "<i8"), ("flag", "u1")])
LAYOUT = {"numbers": np.dtype(np.int64), "records": RECORD, "words": routing.BYTE}
COLUMNS = "numbers array<bigint>, records binary, words binary"


def extract_items(rows):
    item_counts = Counter()
    for row in rows:
        records = unpack(pa.array([bytes(row.records)]), RECORD).tolist()
        items = zip(row.numbers, records, bytes(row.words).split(), strict=True)
        item_counts.update((row.bucket, *item) for item in items)
    return item_counts


@pytest.mark.parametrize(("relay_bytes", "most_rows"), [(1 << 20, 2 * 10), (1, 60 * 5)])
def test_relay_routing_preserves_items_and_bucket_assignments(
    spark, monkeypatch, relay_bytes, most_rows
):
    def generate_bucketed_batches(batches):
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            rng = np.random.default_rng(seed)
            buckets = np.unique(rng.integers(10, size=seed % 6, dtype=np.int32))
            bounds = sizes_to_bounds(rng.integers(4, size=len(buckets)))
            numbers = rng.integers(-(2**62), 2**62, bounds[-1])
            records = np.array([(number, number % 3) for number in numbers], RECORD)
            lists = as_lists(numbers, bounds)
            words = pa.array(
                [b"".join(b"%d " % n for n in row) for row in lists.to_pylist()]
            )
            columns = [buckets, lists, pack(records, bounds), words.cast(pa.binary())]
            yield pa.record_batch(columns, ["bucket", *LAYOUT])

    def collect_routed_rows():
        seeds = spark.range(60, numPartitions=3)
        return routing.route_to_buckets(
            seeds, generate_bucketed_batches, COLUMNS, LAYOUT, Buckets(10, 4)
        ).collect()

    direct = collect_routed_rows()
    monkeypatch.setattr(routing, "DIRECT_BUCKETS", 1)
    monkeypatch.setattr(routing, "RELAY_BYTES", relay_bytes)
    relayed = collect_routed_rows()
    assert extract_items(relayed) == extract_items(direct)
    assert len(direct) > 100 and len(relayed) <= most_rows
