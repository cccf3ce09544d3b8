"""Write a corpus as binary token shards in training order.

Documents are concatenated in id order into one token stream and split into fixed-length sequences.
A keyed permutation assigns each sequence a slot, and each range of slots is one file of raw token
ids. A trainer reads the files sequentially and can resume anywhere by seeking to slot x stride.

The permutation needs the number of sequences, so the encoded documents are staged first. Only their
lengths are sorted globally; the resulting offsets are then partitioned by staged file, so the token
ids are shuffled only once, directly to their shard.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from rxledger.llm.arrays import counts_to_parent_indices, concat_ranges
from rxledger.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    slice_by_size,
    iter_text_chunks,
    select_texts,
)
from rxledger.llm.feistel import FeistelPermutation
from rxledger.llm.offsets import with_offsets
from rxledger.llm.tokens import Vocabulary, as_binary

_MANIFEST_FILENAME = "manifest.json"
_INDEX_SCHEMA = "slot long, shard int, byte_offset long, n_tokens long, ids_crc32 long, doc_ids array<long>"
_READ_BATCH_SIZE = 256
_SCATTER_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot, stored as the output directory's manifest."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    key: str,
    sequence_length: int = 4096,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Write the shards, an index and finally the manifest to a new directory; return the index.

    ``path`` is an absolute path or a URI that PyArrow can open on every executor. The index has one
    row per ``slot``, with its ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), record
    checksum ``ids_crc32`` and ``doc_ids``. Only the stream's last sequence is padded, with the end
    id. The files depend on the documents and the ``key``, never on the partitioning.

    Null or empty text encodes to just the end id, and an empty table produces a manifest with no
    shards. Rows with a null id are dropped, documents are deduplicated by id, and other columns are
    not read.
    """
    if vocabulary.end_id is None or min(sequence_length, sequences_per_shard) < 1:
        raise ValueError(
            "the vocabulary needs an end id, and both sizes must be positive"
        )
    fs, root = FileSystem.from_uri(path)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")

    spark = docs.sparkSession
    id_type = vocabulary.id_type().str
    staging_dir = f"_encoded-{uuid4().hex}"
    encoded = _encode_documents(select_texts(docs), vocabulary, id_type)
    encoded.write.parquet(f"{path}/{staging_dir}", compression="zstd")
    lengths = spark.read.schema(encoded.schema).parquet(f"{path}/{staging_dir}")
    lengths = lengths.select(
        "doc_id", "length", "_metadata.file_name", "_metadata.row_index"
    )
    n_tokens, n_files = (
        lengths.agg(F.sum("length"), count_distinct("file_name")).fillna(0).first()
    )
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, id_type, vocabulary.end_id, key
    )

    doc_offsets = with_offsets(lengths, ["doc_id"], start=col("length"))
    offsets_by_file = doc_offsets.repartition(n_files or 1, "file_name")
    fragments = _split_at_sequence_boundaries(
        offsets_by_file, f"{path}/{staging_dir}", layout
    )
    _plan_shard_writes(fragments, path, layout).write.parquet(f"{path}/index")
    fs.delete_dir(f"{root}/{staging_dir}")
    with fs.open_output_stream(f"{root}/{_MANIFEST_FILENAME}") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_layout(path: str) -> ShardLayout:
    """Read the manifest of a completed shard directory."""
    fs, root = FileSystem.from_uri(path)
    with fs.open_input_stream(f"{root}/{_MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``."""
    fs, root = FileSystem.from_uri(path)
    layout = read_layout(path)
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(_shard_path(root, shard)) as source:
            source.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while record := source.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.bin"


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_type: str
) -> DataFrame:
    encoder = vocabulary.encoder(docs.sparkSession)

    def encode(chunk: pa.RecordBatch) -> Columns:
        ids, counts = encoder(chunk["text"])
        packed = as_binary(ids.astype(id_type), counts)
        return {"doc_id": chunk["doc_id"], "ids": packed, "length": counts}

    return map_texts(docs, encode, "doc_id long, ids binary, length long")


def _read_token_ids(uri: str) -> Iterator[bytes]:
    """Yield each document's packed token ids from one staged Parquet file."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as source:
        reader = ParquetFile(source, buffer_size=1 << 20, pre_buffer=False)
        for batch in reader.iter_batches(
            _READ_BATCH_SIZE, columns=["ids"], use_threads=False
        ):
            yield from batch["ids"].to_pylist()


def _split_at_sequence_boundaries(
    doc_offsets: DataFrame, staging_path: str, layout: ShardLayout
) -> DataFrame:
    """Split token ids at sequence boundaries into fragments with a ``slot`` and ``offset``."""
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        permutation = FeistelPermutation(layout.sequences, layout.key)
        for batch in batches:
            for row_slice in slice_by_size(
                batch["length"].to_numpy(), _SCATTER_BATCH_SIZE
            ):
                chunk, ids = batch[row_slice], bytearray()
                for file_name, row_index in zip(
                    chunk["file_name"], chunk["row_index"].to_pylist()
                ):
                    if row_index == 0:
                        staged_ids = _read_token_ids(f"{staging_path}/{file_name}")
                    ids += next(staged_ids)
                starts = chunk["start"].to_numpy()
                ends = starts + chunk["length"].to_numpy()
                seq_counts = (ends - 1) // seq_len - starts // seq_len + 1
                rows = counts_to_parent_indices(seq_counts)
                seq_ids = concat_ranges(starts // seq_len, seq_counts)
                fragment_starts = np.maximum(starts[rows], seq_ids * seq_len)
                lengths = (
                    np.minimum(ends[rows], (seq_ids + 1) * seq_len) - fragment_starts
                )
                yield {
                    "slot": permutation.forward(seq_ids),
                    "offset": fragment_starts % seq_len,
                    "doc_id": chunk["doc_id"].take(rows),
                    "ids": as_binary(np.frombuffer(ids, layout.id_type), lengths),
                }

    sorted_offsets = doc_offsets.sortWithinPartitions("file_name", "row_index")
    return map_batches(
        sorted_offsets,
        split_documents,
        "slot long, offset int, doc_id long, ids binary",
    )


def _plan_shard_writes(
    fragments: DataFrame, path: str, layout: ShardLayout
) -> DataFrame:
    """Return the lazy index. Evaluating it writes one shard file per partition as a side effect."""
    per_shard = layout.sequences_per_shard

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_chunks(batch["ids"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(rows, lambda row: row["slot"] // per_shard):
            yield _write_shard(path, layout, shard, shard_rows)

    by_shard = fragments.repartitionById(
        max(layout.shards, 1), expr(f"int(slot DIV {per_shard})")
    )
    return map_batches(
        by_shard.sortWithinPartitions("slot", "offset"), write_shards, _INDEX_SCHEMA
    )


def _write_shard(
    path: str, layout: ShardLayout, shard: int, fragments: Iterator[dict]
) -> Columns:
    """Write one shard from its sorted fragments and return its index rows.

    The temporary file is renamed only when complete. Task retries are idempotent because every
    attempt writes the same bytes.
    """
    fs, root = FileSystem.from_uri(path)
    temp_path = f"{root}/.attempt-{uuid4().hex}"
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type)
    index: Columns = {"slot": [], "n_tokens": [], "ids_crc32": [], "doc_ids": []}
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
        for slot, slot_fragments in groupby(fragments, itemgetter("slot")):
            record, doc_ids = bytearray(), []
            for fragment in slot_fragments:
                if fragment["offset"] * padding.itemsize != len(record):
                    raise RuntimeError(
                        "the documents changed while they were being written"
                    )
                record += fragment["ids"]
                doc_ids.append(fragment["doc_id"])
            n_tokens = len(record) // padding.itemsize
            record += padding[n_tokens:].tobytes()
            sink.write(record)
            for column, value in zip(
                index.values(), (slot, n_tokens, crc32(record), doc_ids)
            ):
                column.append(value)

    slots = np.arange(layout.sequences_per_shard) + shard * layout.sequences_per_shard
    slots = slots[slots < layout.sequences]
    seq_starts = FeistelPermutation(layout.sequences, layout.key).inverse(slots) * len(
        padding
    )
    if (
        index["n_tokens"]
        != np.minimum(layout.tokens - seq_starts, len(padding)).tolist()
    ):
        raise RuntimeError("the documents changed while they were being written")
    fs.move(temp_path, _shard_path(root, shard))
    offsets = np.arange(len(slots)) * layout.stride
    return {**index, "shard": np.full(len(slots), shard), "byte_offset": offsets}
