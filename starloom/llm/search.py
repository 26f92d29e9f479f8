"""Ranked lexical search: an inverted index in shards, searched by Block-Max MaxScore.

The index is partitioned by document, so neither building nor searching it shuffles a posting, and
a frequent term weighs on no task more than on another. Weights come from the whole corpus. Only
the heaps of the tasks are shuffled, and merged into each query's best documents.

Tasks cannot tell each other their thresholds. So a sixteenth of the shards is searched first, and
the last score of each query's best documents there is the floor from which all other tasks start.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import (
    MIB,
    ROW_OVERHEAD_BYTES,
    limit_arrow_batches,
    text_blocks,
)
from starloom.llm.distribution import salted_join
from starloom.llm.maxscore import TopK, search_shard
from starloom.llm.postings import SHARD_SCHEMA, Bm25, CorpusSize, Shard, build_shard
from starloom.llm.segments import list_bounds
from starloom.llm.words import lookup_vocabulary_indexes
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.selection import union_by_name, top_n_per_group
from starloom.session import stage
from starloom.sources.store import TableStore

DEFAULT_TOP_K = 20
SHARD_BYTES = 16 * MIB
# The shards are dealt into so many lots, of which the first gives the floors for the others.
SHARD_GROUPS = 16
# The most bytes of queries and their heaps that a task holds. More queries are searched in parts.
PART_BYTES = 64 * MIB
HEAP_ENTRY_BYTES = 128
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A shard is a large row, so Parquet must not gather many of them before it writes or reads one.
SHARD_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "1"}


@dataclass(frozen=True)
class SearchIndex:
    """The stored shards of a corpus, with its size and the scoring that their bounds are for."""

    shards: DataFrame
    corpus: CorpusSize
    scoring: Bm25

    def save(self, store: TableStore, name: str) -> None:
        """Keep the index beyond this application."""
        settings = {**self.corpus._asdict(), **asdict(self.scoring)}
        # The settings lie in the rows, so that one write replaces the whole index or none of it.
        fields = (
            F.lit(value).cast("bigint").alias(key) for key, value in settings.items()
        )
        store.write(
            name, self.shards.withColumn("settings", F.struct(*fields)), **SHARD_OPTIONS
        )

    @classmethod
    def load(cls, store: TableStore, name: str, *more: str) -> SearchIndex:
        """Open an index that ``save`` wrote, or several as one."""
        docs, terms, *scoring = store[name].select("settings.*").first() or (0, 0)
        index = cls(
            store[name].drop("settings"), CorpusSize(docs, terms), Bm25(*scoring)
        )
        return reduce(cls.union, (cls.load(store, other) for other in more), index)

    def union(self, other: SearchIndex) -> SearchIndex:
        """Return the index of both corpora, which ranks as if it had been built at once.

        No shard is read or rewritten. Raises ``ValueError`` if the two differ in their scoring.
        """
        if not (self.corpus.docs and other.corpus.docs):
            return self if self.corpus.docs else other
        if self.scoring != other.scoring:
            raise ValueError(
                "Indexes with different scoring cannot be searched as one."
            )
        corpus = CorpusSize(*map(sum, zip(self.corpus, other.corpus, strict=True)))
        return SearchIndex(self.shards.unionByName(other.shards), corpus, self.scoring)


def build_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> SearchIndex:
    """Index every term of every ``(doc_id, text)`` row, in shards of ``shard_bytes`` of text.

    Terms are the runs between ASCII characters other than letters and digits, with A to Z
    lower-cased. Null and empty texts have no terms and do not count as documents, and neither do
    rows without an id. Repeated rows are separate documents. Texts are indexed whole, other
    columns are ignored, and no rows give an empty index.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    limit_arrow_batches(docs.sparkSession)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_shard(block, scoring) for block in text_blocks(batches, shard_bytes)
        )

    lot = F.expr(f"int(pmod(xxhash64(doc_ids), {SHARD_GROUPS}))")
    shards = stage(
        texts.mapInArrow(index, SHARD_SCHEMA).withColumn("lot", lot), **SHARD_OPTIONS
    )
    lengths = shards.selectExpr("explode(lengths) AS n")
    corpus = CorpusSize(
        *lengths.selectExpr("count_if(n > 0)", "zeroifnull(sum(n))").first()
    )
    return SearchIndex(shards, corpus, scoring)


def search(
    index: SearchIndex,
    items: DataFrame,
    top: int = DEFAULT_TOP_K,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the ``top`` documents of every item.

    ``items`` has ``item_id`` and ``text``. A document's score adds up the weight times the impact
    of each of the item's terms, repeats included. Only scores above 0 are returned, and equal ones
    are ranked by ``doc_id``. The result is exact.

    An item whose text is null, empty or has no indexed term gives no rows. Repeated items count
    once, different texts under one id are ranked apart, and a null id is an id like any other.
    Texts are used whole, and other columns are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1.")
    limit_arrow_batches(items.sparkSession)
    queries = stage(build_weighted_queries(index, items))
    ranked = [
        _find_top_documents(index, part, top)
        for part in _split_queries(queries, top, part_bytes)
    ]
    return union_by_name(ranked).select("query.item_id", "rank", "doc_id", "score")


def build_weighted_queries(index: SearchIndex, items: DataFrame) -> DataFrame:
    """Return each distinct item as a ``query`` with its ``terms`` and their positive weights.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``
    each time that the item has it.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = F.explode(F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0))
    query = "struct(item_id, unhex(sha2(text, 256)) AS text_hash)"
    queries = items.select("text", *alias_columns(query=query)).distinct()
    wanted = queries.select("query", term.alias("term"))
    wanted = stage(
        wanted.groupBy("query", "term").agg(*alias_columns(repeats="count(*)"))
    )
    vocabulary = stage(
        wanted.groupBy(*alias_columns(key="term")).agg(
            *alias_columns(key_rows="count(*)")
        )
    )

    # A term has one row per shard here, however many documents hold it.
    lists = index.shards.selectExpr(
        "inline(arrays_zip(terms, list_sizes)) AS (key, size)"
    )
    weight = f"floor(1000 * ln({2 * index.corpus.docs + 2}D / (2 * sum(size) + 1)))"
    weights = (
        lists.join(vocabulary, "key")
        .groupBy("key", "key_rows")
        .agg(*alias_columns(weight=weight))
    )
    weights = stage(weights.where("weight > 0"))
    weighted = salted_join(wanted, wanted["term"], wanted["query"], weights, "inner")
    return weighted.groupBy("query").agg(
        *alias_columns(terms="collect_list(struct(term, weight * repeats AS weight))")
    )


def _split_queries(
    queries: DataFrame, top: int, part_bytes: int
) -> Iterator[DataFrame]:
    """Split the queries into parts that weigh at most ``part_bytes`` plus one query."""
    size = f"""aggregate(terms, {top * HEAP_ENTRY_BYTES}L,
        (size, entry) -> size + {ROW_OVERHEAD_BYTES} + octet_length(entry.term))"""
    sized = queries.select("*", *alias_columns(size=size))
    if sized.selectExpr("zeroifnull(sum(size))").first()[0] <= part_bytes:
        yield queries
        return
    placed = with_running_aggregates(sized, [], ["query"], {"before": "size"})
    numbered = stage(
        placed.selectExpr("query", "terms", f"before div {part_bytes} AS part")
    )
    for (number,) in numbered.select("part").distinct().collect():
        yield numbered.where(f"part = {number}").drop("part")


def _find_top_documents(index: SearchIndex, queries: DataFrame, top: int) -> DataFrame:
    """Search the first lot of shards, and from its floors the others. Each shard is read once."""
    open_shard = partial(Shard, corpus=index.corpus, scoring=index.scoring)
    schema = f"query {queries.schema['query'].dataType.simpleString()}, doc_id bigint, score bigint"

    def hits(lots: str, asked: DataFrame) -> DataFrame:
        work = partial(
            _search_shards, asked.toArrow().combine_chunks(), open_shard, top
        )
        return index.shards.where(lots).mapInArrow(work, schema)

    def best(found: DataFrame) -> DataFrame:
        return stage(
            top_n_per_group(found, ["query"], [F.desc("score"), "doc_id"], top, "rank")
        )

    first = best(hits("lot = 0", queries.selectExpr("*", "bigint(NULL) AS floor")))
    floors = first.where(f"rank = {top}").selectExpr("query", "score AS floor")
    others = hits("lot > 0", queries.join(floors, "query", "left"))
    return best(others.unionByName(first.drop("rank")))


def _search_shards(
    queries: pa.Table,
    open_shard: Callable[[pa.RecordBatch], Shard],
    top: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search the shards of a task. Each shard starts from the thresholds of those before it."""
    entries = queries["terms"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    spans = [slice(*edges) for edges in pairwise(list_bounds(entries))]
    weights = weights.to_numpy()
    heaps = [TopK(top, floor) for floor in queries["floor"].to_pylist()]
    for batch in batches:
        for row in range(batch.num_rows):
            shard = open_shard(batch.slice(row, 1))
            numbers = lookup_vocabulary_indexes(terms, shard.terms).astype(np.int64)
            for span, heap in zip(spans, heaps, strict=True):
                held = numbers[span] >= 0
                search_shard(shard, numbers[span][held], weights[span][held], heap)
    hits = [(number, *hit) for number, heap in enumerate(heaps) for hit in heap.hits()]
    owners, doc_ids, scores = np.array(hits, np.int64).reshape(-1, 3).T
    found = pa.table(
        {"query": queries["query"].take(owners), "doc_id": doc_ids, "score": scores}
    )
    yield from found.to_batches()
