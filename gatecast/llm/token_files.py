"""Read and write a tokenized corpus as compact binary files sorted by ``doc_id``.

Token ids are replaced by their frequency rank in the corpus and encoded with Stream VByte, so the
most frequent tokens take one byte. Directory layout::

    ranks.bin       the token id for each rank, as uint32
    tokens-*.bin    contiguous ranges of documents
    manifest/       Parquet, written last: each file's name, first doc_id, counts and start offset

Token file format (little-endian)::

    b"GCT1", document count: uint32, null id count (these documents come first): uint32
    per document: doc_id int64, token count uint32, data byte count uint32
    the control bytes of all documents, then their data bytes

Each task attempt writes to unique file names. The manifest lists only files from successful
attempts, so a lost executor can at worst leave orphan files that readers ignore.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from gatecast.llm import stream_vbyte
from gatecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    unpack_arrow_array,
)
from gatecast.llm.batches import (
    Batches,
    Columns,
    add_columns,
    map_batches,
    map_chunks,
    split_by_weight,
)
from gatecast.llm.ordering import with_offsets
from gatecast.llm.text_encoder import TextEncoder
from gatecast.sources.files import Location
from gatecast.sources.scratch import materialize, scratch_scope

MAGIC = b"GCT1"
_HEADER = struct.Struct("<4sII")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tokens", "<u4"), ("data_bytes", "<u4")]
)
_MANIFEST_SCHEMA = (
    "task long, part long, file string, first_doc_id long, documents long, tokens long"
)
_DECODE_BATCH_SIZE = 500_000


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 32 * 2**20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write files of about ``file_bytes`` each.

    Null or empty text is stored as just the EOS token, and documents are never split across files.
    Rows with a null ``doc_id`` come first. Rows with duplicate ids are all stored, ordered by a
    hash of their encoded tokens. Other columns are dropped. ``output_dir`` must not already
    contain token files.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_str(Location(spark, tokenizer_path).read_text())
    vocab_size = max(*tokenizer.get_vocab().values(), eos_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoder = TextEncoder(tokenizer)

    def tokenize(texts: pa.StringArray) -> Columns:
        ids, offsets = encoder.encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        return [pack(ids_with_eos, offsets + np.arange(len(offsets)))]

    with scratch_scope(spark):
        texts_df = documents.select(col("doc_id").cast("long"), "text")
        tokenized_df = add_columns(texts_df, tokenize, "ids binary", keep_source=False)
        tokenized_df = materialize(tokenized_df, compression="zstd")

        rank_to_id = _ids_by_frequency(tokenized_df, id_dtype, vocab_size)
        Location(spark, f"{output_dir}/ranks.bin").create(
            rank_to_id.astype("<u4").tobytes()
        )
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

        def compress(column: pa.Array) -> Columns:
            ids, offsets = unpack_arrow_array(column, id_dtype)
            return [
                np.diff(offsets),
                *stream_vbyte.encode(id_to_rank.take(ids), np.diff(offsets)),
            ]

        encoded_schema = "tokens long, control binary, data binary"
        encoded_df = add_columns(
            tokenized_df, compress, encoded_schema, source="ids", keep_source=False
        )
        sort_cols = ["doc_id", xxhash64("control", "data")]
        files_df = map_batches(
            encoded_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            partial(
                _write_files,
                uri=Location(spark, output_dir).uri(),
                file_bytes=file_bytes,
            ),
            _MANIFEST_SCHEMA,
        )
        manifest_df, _ = with_offsets(
            materialize(files_df), ["task", "part"], {"start": col("tokens")}
        )
        manifest_df.drop("task", "part").write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read token files into one row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids,
    including EOS, as an array or, if ``packed``, as little-endian uint32 bytes.
    """
    uri = Location(spark, input_dir).uri()

    def read_partition(manifest_batches: Batches) -> Batches:
        rank_to_id = np.frombuffer(_read_file(uri, "ranks.bin"), "<u4")
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            start = entry["start"]
            for doc_ids, lengths, ranks in decode_file(_read_file(uri, entry["file"])):
                ids = rank_to_id.take(ranks)
                offsets = lengths_to_offsets(lengths)
                ids = (
                    pack(ids, offsets)
                    if packed
                    else to_list_array(ids.astype(np.int32), offsets)
                )
                columns = [doc_ids, start + offsets[:-1], lengths, ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += offsets[-1]

    files_df = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        files_df.repartition(max(files_df.count(), 1)), read_partition, schema
    )


def decode_file(content: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc ids, token counts and concatenated token ranks for each batch of documents."""
    magic, num_documents, num_null_ids = _HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("This is not a token file.")
    entries = np.frombuffer(content, _INDEX_ENTRY_DTYPE, num_documents, _HEADER.size)
    doc_ids = pa.array(
        entries["doc_id"].copy(), mask=np.arange(num_documents) < num_null_ids
    )
    lengths = entries["tokens"].astype(np.int64)
    body = np.frombuffer(content, np.uint8, offset=_HEADER.size + entries.nbytes)
    control_offsets = lengths_to_offsets(stream_vbyte.control_lengths(lengths))
    data_offsets = control_offsets[-1] + lengths_to_offsets(entries["data_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError("The token file is not as long as its header says.")
    for start, end in split_by_weight(lengths, _DECODE_BATCH_SIZE):
        sections = (
            body[control_offsets[start] : control_offsets[end]],
            body[data_offsets[start] : data_offsets[end]],
        )
        token_counts = lengths[start:end]
        yield doc_ids[start:end], token_counts, stream_vbyte.decode(
            *sections, token_counts
        )


def _ids_by_frequency(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids sorted by descending corpus frequency, then by ascending id."""

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(unpack_arrow_array(chunk["ids"], id_dtype)[0])
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_chunks(
        tokenized_df.select("ids"), count_tokens, "id long, uses long", bulk="ids"
    )
    ids, total_counts = partial_counts_df.groupBy("id").sum("uses").toArrow().columns
    frequency = np.zeros(vocab_size, np.int64)
    frequency[ids.to_numpy()] = total_counts.to_numpy()
    return np.argsort(-frequency, kind="stable")


def _write_files(batches: Batches, uri: str, file_bytes: int) -> Batches:
    file_system, root = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, batch in enumerate(_rebatch_by_file_size(batches, file_bytes)):
        (control, _), (data, data_offsets) = unpack_arrow_array(
            batch["control"]
        ), unpack_arrow_array(batch["data"])
        entries = np.empty(len(batch), _INDEX_ENTRY_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        entries["tokens"], entries["data_bytes"] = batch["tokens"], np.diff(
            data_offsets
        )
        header = _HEADER.pack(MAGIC, len(batch), batch["doc_id"].null_count)

        file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex[:12]}.bin"
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            for section in (header, entries.tobytes(), control, data):
                stream.write(section)
        counts = {
            "documents": [len(batch)],
            "tokens": [pc.sum(batch["tokens"]).as_py()],
        }
        file_info = {"task": [partition_id], "part": [file_index], "file": [file_name]}
        yield pa.record_batch(
            {**file_info, "first_doc_id": batch["doc_id"][:1], **counts}
        )


def _rebatch_by_file_size(batches: Batches, file_bytes: int) -> Batches:
    """Rebatch rows, ending each batch at the row that brings its size to at least ``file_bytes``."""
    buffered, remaining_bytes = [], file_bytes
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("control", "data")
        )
        end_offsets = np.cumsum(row_sizes + _INDEX_ENTRY_DTYPE.itemsize, dtype=np.int64)
        while (last := np.searchsorted(end_offsets, remaining_bytes)) < len(batch):
            yield pa.concat_batches([*buffered, batch[: last + 1]])
            batch, end_offsets = (
                batch[last + 1 :],
                end_offsets[last + 1 :] - end_offsets[last],
            )
            buffered, remaining_bytes = [], file_bytes
        if len(batch):
            buffered.append(batch)
            remaining_bytes -= end_offsets[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _read_file(uri: str, file_name: str) -> bytes:
    file_system, root = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{root}/{file_name}") as stream:
        return stream.read()
