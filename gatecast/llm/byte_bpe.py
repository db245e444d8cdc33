"""Byte-level BPE loaded from a ranks file, producing the same token ids as tiktoken.

Text is pre-tokenized into pieces with a regex. The distinct pieces in a chunk are bucketed by
length into padded matrices. Each iteration merges the leftmost lowest-ranked pair in every row,
compacts the rows and drops those with no merges left. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from gatecast.llm.arrays import (
    HashTable,
    to_list_array,
    lengths_to_offsets,
    expand,
    pack,
    concat_ranges,
    unpack_arrow_array,
)
from gatecast.llm.batches import Columns, add_columns
from gatecast.sources.files import Location

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A matrix needs one iteration per merge, so its cost is quadratic in its width. The rare pieces
# that exceed the largest bucket use a heap-based implementation of the same merge rule.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_NO_RANK = np.iinfo(np.int32).max


def encode_documents(
    documents: DataFrame, bpe: ByteBpe, packed: bool = False
) -> DataFrame:
    """Replace ``text`` with token ``ids``, without special tokens. Null or empty text has no ids.

    The ids are an array or, if ``packed``, a single binary value of little-endian unsigned 32-bit
    integers, which is cheaper to transfer and memory-map.
    """

    def encode(texts: pa.StringArray) -> Columns:
        pieces = [bpe.splitter.findall(text) for text in texts.to_pylist()]
        ids, offsets = expand(
            pa.array(pieces, pa.list_(pa.string())), bpe.encode_pieces
        )
        return [
            pack(ids.astype("<u4"), offsets) if packed else to_list_array(ids, offsets)
        ]

    added_ddl = "ids binary" if packed else "ids array<int>"
    return add_columns(documents, encode, added_ddl, keep_source=False)


def decode_ids(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``ids`` (packed or array) into a new binary column, ``decoded``.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    tokens = bpe.tokens

    def decode(column: pa.Array) -> Columns:
        ids, offsets = unpack_arrow_array(column, "<u4")
        data, token_offsets = unpack_arrow_array(tokens.take(ids))
        return [pack(data, token_offsets[offsets])]

    return add_columns(encoded_df, decode, "decoded binary", source="ids")


class ByteBpe:
    """A byte-level BPE vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([value]) for value in range(256)]
        if sorted(ranks.values()) != list(range(len(ranks))) or not ranks.keys() >= {
            *single_bytes
        }:
            raise ValueError(
                "Ranks must count from 0 without gaps and cover every single byte."
            )
        self.splitter = regex.compile(pattern)
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self._padding = len(ranks)
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._merges = HashTable(
            pair_keys, merged_ids.astype(np.int32), missing=_NO_RANK
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Read a file with one base64 token and its rank on each line."""
        fields = Location(spark, path).read_text().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each non-empty piece. In-vocabulary pieces skip merging."""
        data, offsets = unpack_arrow_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Token ids overwrite each piece's byte ids in place; unused slots are filled with padding.
        ids = self._byte_ids[data]

        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        is_token = vocab_ids >= 0
        ids[concat_ranges(starts[is_token], lengths[is_token])] = self._padding
        ids[starts[is_token]] = vocab_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            data_mask = np.arange(width + 1) < lengths[rows, None]
            positions = concat_ranges(starts[rows], lengths[rows])
            matrix = np.full(data_mask.shape, self._padding, np.int32)
            matrix[data_mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[data_mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            self._merge_in_place(ids[offsets[row] : offsets[row + 1]])

        token_mask = ids != self._padding
        return to_list_array(ids[token_mask], lengths_to_offsets(token_mask)[offsets])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._merges[pair_keys.ravel()].reshape(pair_keys.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding and also serves as column -1."""
        result = np.full_like(ids, self._padding)
        ranks = self._rank(ids, np.roll(ids, -1, axis=1))
        source_rows = np.arange(len(ids))
        while len(ids):
            width = ids.shape[1]
            cols = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ids)), cols]
            active = merged_ids != _NO_RANK
            result[source_rows[~active], :width] = ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != cols[:, None])
            ids, ranks = (
                matrix[keep_mask].reshape(-1, width - 1) for matrix in (ids, ranks)
            )
            source_rows = source_rows[active]
            cols = cols[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(ids))
            ids[rows, cols] = merged_ids
            ranks[rows, cols] = self._rank(merged_ids, ids[rows, cols + 1])
            ranks[rows, cols - 1] = self._rank(ids[rows, cols - 1], merged_ids)
        return result

    def _merge_in_place(self, piece: np.ndarray) -> None:
        """Merge a long piece using a linked list and a heap of pairs keyed by rank and position."""
        ids = [*piece.tolist(), self._padding]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        rank_cache: dict[tuple[int, int], int] = {}

        def get_rank(pos: int) -> int:
            if ids[pos] == self._padding:
                return _NO_RANK
            pair = ids[pos], ids[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = self._rank(*np.array(pair)[:, None]).item()
            return rank_cache[pair]

        heap = [(get_rank(pos), pos) for pos in range(len(piece))]
        heapq.heapify(heap)
        while heap[0][0] != _NO_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rank, self._padding
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        piece[:] = ids[:-1]
