"""Near-duplicate document detection using 64-bit SimHash fingerprints.

Fingerprints are split into ``max_distance + 3`` blocks. Any two within Hamming distance
``max_distance`` match on at least three blocks, so joining on every combination of three finds all
near-duplicate pairs (Manku, Jain and Das Sarma, 2007). At distance 3 the join keys have about 32
bits, which keeps random collisions rare among billions of documents.

Fingerprints are deduplicated before the join. Skewed buckets are salted into sub-buckets, pairs of
which are compared in separate tasks. Each task emits only the edges needed to connect its matches,
so no match is missed and no group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gatecast.llm.arrays import unpack_arrow_array
from gatecast.llm.batches import Columns, add_columns, map_chunks, row_key
from gatecast.llm.components import connected_components, spanning_edges
from gatecast.operators.lookups import join_lookup
from gatecast.sources.scratch import materialize

HASH_SEED = 42
SHARED_BLOCKS = 3
# Target number of fingerprints per salted sub-bucket.
PART_SIZE = 512
_SHINGLES_PER_BATCH = 50_000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document: ``doc_id``, its signed ``fingerprint``, and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all its ids
    are null. Null and blank texts have fingerprint zero and so share a group. Other columns are
    ignored.
    """
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each group, preserving all columns.

    Exact duplicates are reduced to one row. A row with a null id is kept only if every id in its
    group is null. As long as the keys to drop fit in a broadcast, only the texts of exact duplicate
    rows are shuffled.
    """
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    key_counts_df = groups_df.groupBy("key", expr("key = first").alias("leads")).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter("count > 1 or not leads").drop("count")
    )
    repeated_canonical_df = materialize(duplicate_keys_df.filter("leads"))
    keyed_df = documents.select(row_key().alias("key"), struct("*").alias("document"))
    deduplicated_df = keyed_df.join(
        repeated_canonical_df, "key", "semi"
    ).dropDuplicates(["key"])
    return (
        keyed_df.join(duplicate_keys_df, "key", "anti")
        .union(deduplicated_df)
        .select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``node, other`` edges spanning each near-duplicate group of distinct fingerprints."""
    bucket_keys = [
        xxhash64(col("fingerprint").bitwiseAND(mask), lit(mask))
        for mask in _block_masks(max_distance)
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(array(bucket_keys)).alias("bucket")
    )
    shared_buckets_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    shared_buckets_df = shared_buckets_df.select(
        "bucket", ceil(col("count") / PART_SIZE).alias("parts")
    )
    salted_df = materialize(
        join_lookup(bucketed_df, shared_buckets_df, ["bucket"], "inner")
        .groupBy(
            "bucket", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    left_df = salted_df.selectExpr(
        "bucket", "part as low", "explode(sequence(part, parts - 1)) as high", "members"
    )
    right_df = salted_df.selectExpr(
        "bucket",
        "explode(sequence(0, part)) as low",
        "part as high",
        "members as others",
    )
    # Force a sort-merge join: unlike a broadcast, its shuffle spreads a bucket's pairs across tasks.
    pairs_df = left_df.join(right_df.hint("merge"), ["bucket", "low", "high"])
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    candidates_df = pairs_df.select("members", "others")
    return map_chunks(
        candidates_df, verify_pairs, "node long, other long", bulk="members"
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""

    def compute_fingerprints(texts: pa.StringArray) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    texts_df = documents.select(row_key().alias("key"), "text")
    fingerprints_df = materialize(
        add_columns(
            texts_df, compute_fingerprints, "fingerprint long", keep_source=False
        )
    )

    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    connected_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "leader"), "fingerprint")
    )
    component_keys_df = connected_df.groupBy("leader").agg(F.min("own").alias("shared"))
    shared_keys_df = join_lookup(connected_df, component_keys_df, ["leader"]).select(
        "fingerprint", "shared"
    )
    canonical_keys_df = distinct_df.join(shared_keys_df, "fingerprint", "left").select(
        "fingerprint", coalesce("shared", "own")["key"].alias("first")
    )
    return join_lookup(fingerprints_df, canonical_keys_df, ["fingerprint"])


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``SHARED_BLOCKS`` blocks."""
    blocks = np.array_split(np.int64(1) << np.arange(64), max_distance + SHARED_BLOCKS)
    block_subsets = combinations(blocks, SHARED_BLOCKS)
    return [
        np.bitwise_or.reduce(np.concatenate(subset)).item() for subset in block_subsets
    ]


def _verify_candidate_pairs(pairings: pa.RecordBatch, max_distance: int) -> Columns:
    columns = (unpack_arrow_array(column, np.int64) for column in pairings.columns)
    edges = []
    for left, right in zip(
        *(np.split(values, offsets[1:-1]) for values, offsets in columns)
    ):
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        left_indices, right_indices = np.nonzero(distances <= max_distance)
        matches = left[left_indices], right[right_indices]
        edges.append(
            spanning_edges(*matches) if len(left_indices) > PART_SIZE else matches
        )
    return spanning_edges(*(np.concatenate(endpoints) for endpoints in zip(*edges)))
