"""Byte-level BPE over a corpus, encoding each distinct pre-token once.

1. Documents are pre-tokenized in blocks. Each block is dictionary-encoded: it stores its distinct
   pre-tokens and a dictionary index for every position.
2. The pre-tokens of all blocks are hash-partitioned to co-locate duplicates. Each is encoded once,
   and its token ids are shuffled back to the blocks that contain it.
3. Each block looks up the token ids for its positions and reassembles its documents.

A frequent word is therefore shuffled once per block rather than once per occurrence. The
positions, which make up most of the data, are written once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import (
    MIB,
    as_struct,
    limit_arrow_batches,
    slices,
    text_blocks,
)
from starloom.llm.distribution import Buckets, stage_bucketed
from starloom.llm.segments import (
    as_binaries,
    as_lists,
    as_strings,
    sizes_to_bounds,
    flat_bytes,
    list_bounds,
    pack,
    run_bounds,
    unpack,
)
from starloom.llm.tokenizer import Tokenizer

BLOCK_BYTES = 16 * MIB
BUCKET_BYTES = 16 * MIB
# Number of pre-tokens or tokens to pack, reassemble or decode per chunk.
CHUNK_WORDS = 1 << 19
# Requests hold the bytes and lengths of pre-tokens; responses hold their token ids and lengths.
BLOCK_SCHEMA = """doc_ids array<bigint>, word_counts array<bigint>, positions array<binary>,
    slots array<binary>, requests array<struct<bucket: bigint, lengths: binary, words: binary>>"""
RESPONSE_SCHEMA = "block bigint, bucket int, lengths binary, ids binary"
ROUND_TRIP_SCHEMA = """doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string,
    token_ids array<int>"""


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for each row, with token ids that match tiktoken's.

    Special tokens are not used. Null or empty text produces no token ids. Duplicate rows and rows
    with a null id are preserved. Text is never truncated, other columns are ignored, and empty
    input returns an empty result. ``block_bytes`` trades task memory against shuffle size and does
    not affect the output.
    """
    blocks_df = _encode_blocks(docs, tokenizer, block_bytes)
    return blocks_df.mapInArrow(
        _reassemble_documents, "doc_id bigint, token_ids array<int>"
    )


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes. A null or empty array decodes to empty bytes.

    Ids are looked up locally in each task, since the vocabulary is small and does not grow with
    the corpus. The result is null if any id is null or out of vocabulary.
    """
    token_bytes = tokenizer.token_bytes()

    def apply(id_lists: pa.Array) -> pa.Array:
        chunks = slices(np.diff(list_bounds(id_lists)), CHUNK_WORDS)
        return pa.concat_arrays(
            [_decode_tokens(id_lists[chunk], token_bytes) for chunk in chunks]
        )

    return F.arrow_udf(apply, "binary")(token_ids)


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode documents, returning token ids with checksums for verification.

    Returns one ``ROUND_TRIP_SCHEMA`` row per row of ``encode_documents``. The SHA-256 digests cover
    the ids, as little-endian unsigned 32-bit integers, and the decoded bytes.
    """
    token_bytes = tokenizer.token_bytes()

    def add_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_lists = batch["token_ids"]
        bounds = list_bounds(id_lists)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "ids_sha256": _hash_segments(
                    id_lists.flatten().to_numpy().astype("<u4"), bounds
                ),
                "decoded_sha256": _hash_segments(
                    *flat_bytes(_decode_tokens(id_lists, token_bytes))
                ),
                "token_ids": id_lists,
            }
        )

    # Reassemble and decode in the same step to avoid a second Python worker per task.
    blocks_df = _encode_blocks(docs, tokenizer, BLOCK_BYTES)
    return blocks_df.mapInArrow(
        lambda batches: map(add_checksums, _reassemble_documents(batches)),
        ROUND_TRIP_SCHEMA,
    )


def _encode_blocks(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int
) -> DataFrame:
    """Split documents into blocks and join each to the token ids of its distinct pre-tokens."""
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    limit_arrow_batches(docs.sparkSession)
    buckets = Buckets.for_texts(texts_df, BUCKET_BYTES)
    pretokenize = partial(_split_blocks, tokenizer, buckets.count, block_bytes)
    indexed_df = texts_df.mapInArrow(pretokenize, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks_df = stage_bucketed(indexed_df, "block", buckets.tasks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(
            tokenizer, text_blocks(batches, block_bytes // 4 + 1, "words")
        )

    responses_df = (
        buckets.group(blocks_df.select("block", F.inline("requests")))
        .applyInArrow(encode, RESPONSE_SCHEMA)
        .repartition(buckets.tasks, "block")
        .groupBy("block")
        .agg(*alias_columns(replies="collect_list(struct(bucket, lengths, ids))"))
    )
    return blocks_df.drop("requests").join(responses_df.hint("merge"), "block", "left")


def _split_blocks(
    tokenizer: Tokenizer,
    buckets: int,
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize blocks lazily, releasing each one before the next is processed."""
    return map(
        partial(_split_block, tokenizer, buckets), text_blocks(batches, block_bytes)
    )


def _split_block(
    tokenizer: Tokenizer, buckets: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Pre-tokenize a block into a single ``BLOCK_SCHEMA`` row.

    ``positions`` holds the dictionary index of each pre-token in the texts, and ``slots`` holds
    the dictionary index of each pre-token in the requests.
    """
    vocabulary, codes, bounds = tokenizer.coded_words(block["text"])
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.view(pa.binary()).to_pylist())
    bucket_ids = (np.fromiter(hashes, np.uint64) % buckets).astype(np.int64)
    # Assign low indices to frequent words and sort ties; both improve compression.
    words = pa.table(
        {"rarity": -np.bincount(codes), "bucket": bucket_ids, "word": vocabulary}
    )
    sort_order = pc.sort_indices(
        words, [(name, "ascending") for name in words.column_names]
    )
    words = words.take(sort_order)
    slots = pc.sort_indices(words["bucket"]).to_numpy().astype("<i4")
    bucket_ids = words["bucket"].to_numpy()[slots]
    bucket_bounds = run_bounds(bucket_ids)
    data, word_bounds = flat_bytes(words["word"].combine_chunks().take(slots))
    requests = as_struct(
        bucket=bucket_ids[bucket_bounds[:-1]],
        lengths=pack(np.diff(word_bounds).astype("<i4"), bucket_bounds),
        words=as_binaries(data, word_bounds[bucket_bounds]),
    )
    positions = np.argsort(sort_order).astype("<i4")[codes]
    return pa.record_batch(
        {
            "doc_ids": _as_single_list(block["doc_id"]),
            "word_counts": _as_single_list(np.diff(bounds)),
            "positions": _as_single_list(_pack_chunks(positions)),
            "slots": _as_single_list(_pack_chunks(slots)),
            "requests": _as_single_list(requests),
        }
    )


def _as_single_list(values: pa.Array | np.ndarray) -> pa.Array:
    return as_lists(values, np.array([0, len(values)]))


def _pack_chunks(values: np.ndarray) -> pa.Array:
    chunks = np.array_split(values, len(values) // CHUNK_WORDS + 1)
    return pa.concat_arrays(
        [pack(chunk, np.array([0, len(chunk)])) for chunk in chunks]
    )


def _unpack_chunks(chunks: pa.Array) -> np.ndarray:
    return np.concatenate(
        [unpack(chunks.slice(i, 1), "<i4") for i in range(len(chunks))]
    )


def _encode_bucket(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's requests, preserving pre-token order within each request.

    Only the bucket's vocabulary and its token ids are cached across batches.
    """
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for requests in batches:
        data, request_bounds = flat_bytes(requests["words"])
        word_bounds = sizes_to_bounds(unpack(requests["lengths"], "<i4"))
        words = as_strings(data, word_bounds)
        bounds = np.searchsorted(word_bounds, request_bounds)
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        codes = encoded.indices[len(cached_words) :]
        new_words = encoded.dictionary[len(cached_words) :]
        cached_words = encoded.dictionary
        cached_ids = pa.concat_arrays([cached_ids, tokenizer.encode_words(new_words)])
        ids = cached_ids.take(codes)
        yield pa.record_batch(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "lengths": pack(pc.list_value_length(ids).to_numpy(), bounds),
                "ids": pack(ids.flatten().to_numpy(), list_bounds(ids)[bounds]),
            }
        )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, token_ids)`` batches from blocks joined with their responses."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        responses = block["replies"].flatten()
        _, lengths, ids = responses.take(
            pc.sort_indices(responses.field("bucket"))
        ).flatten()
        id_lists = as_lists(unpack(ids, "<i4"), sizes_to_bounds(unpack(lengths, "<i4")))
        ids_by_slot = id_lists.take(
            np.argsort(_unpack_chunks(block["slots"].flatten()))
        )

        positions = _unpack_chunks(block["positions"].flatten())
        doc_ids = block["doc_ids"].flatten()
        counts = block["word_counts"].flatten().to_numpy()
        bounds = sizes_to_bounds(counts)
        for chunk in slices(counts + 1, CHUNK_WORDS):
            tokens = ids_by_slot.take(
                positions[bounds[chunk.start] : bounds[chunk.stop]]
            )
            token_ids = as_lists(
                tokens.flatten(), list_bounds(tokens)[sizes_to_bounds(counts[chunk])]
            )
            yield pa.record_batch({"doc_id": doc_ids[chunk], "token_ids": token_ids})


def _decode_tokens(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    bounds = list_bounds(id_lists)
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    data, token_bounds = flat_bytes(tokens)
    invalid_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    is_valid = np.diff(np.searchsorted(invalid_indices, bounds)) == 0
    return pc.if_else(is_valid, as_binaries(data, token_bounds[bounds]), None)


def _hash_segments(values: np.ndarray, bounds: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(segment).hexdigest()
        for segment in np.split(values, bounds[1:-1])
    ]
