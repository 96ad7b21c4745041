"""Store a tokenized corpus as binary record files with an index for random access.

    records/part-00000.tfrecord   one record per document, framed by `millrace.llm.framing`
    index/                        Parquet: doc_id, start, n_tokens, shard, offset, id_bytes

A payload holds a document's token ids as little-endian unsigned integers of `id_bytes` bytes.
`offset` is the record's byte offset in its `shard` file, and `start` is its global token offset.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.framing import FRAME_BYTES, encode_tfrecords, decode_tfrecords
from millrace.llm.subwords import SubwordEncoder
from millrace.llm.tasks import Batches, resolve_filesystem, use_small_batches
from millrace.operators.skew import num_shuffle_partitions
from millrace.session import save_temporary
from millrace.sources.paths import SharedPath

_POSITION_SCHEMA = "doc_id long, start long"
_INDEX_SCHEMA = (
    f"{_POSITION_SCHEMA}, n_tokens long, shard int, offset long, id_bytes int"
)


def write_token_files(
    documents: DataFrame, folder: str, encoder: SubwordEncoder, eos_id: int
) -> None:
    """Tokenize each full text, append `eos_id`, and write the records sorted by `doc_id`.

    Null text is treated as empty, so its record contains only `eos_id`. Every row gets a record:
    null ids sort last, and ties are broken by text hash. Empty input produces an empty index. The
    folder must not already exist, and the index is written only after all records are complete.
    """
    root = SharedPath(documents.sparkSession, folder)
    if root.exists():
        raise FileExistsError(f"{folder} already exists")
    use_small_batches(documents.sparkSession)
    records_uri = (root / "records").uri()
    id_type = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, eos_id) < 1 << 16 else "<u4"
    )

    sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
    local_index = save_temporary(
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(
                batches, records_uri, encoder, eos_id, id_type
            ),
            _INDEX_SCHEMA,
        )
    )
    # This table is small: one row per shuffle partition.
    shard_totals = local_index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    index = local_index.join(
        F.broadcast(shard_totals.select("shard", shard_start.alias("before"))), "shard"
    )
    index = index.withColumn("start", F.col("start") + F.col("before"))
    index.select(*local_index.columns).write.parquet(str(root / "index"))


def read_token_files(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start` and `ids`. A corrupt record fails the job.

    If `shuffle_seed` is set, rows are returned in a reproducible random order. Only the index is
    shuffled; each record is then fetched by its offset.
    """
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    index, records_uri = _load_index(spark, folder, sort_key)
    return index.mapInArrow(
        lambda batches: _read_records(batches, records_uri),
        f"{_POSITION_SCHEMA}, ids array<int>",
    )


def digest_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record and return its `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `ids_crc32` is the CRC-32 of the token ids as little-endian 32-bit integers, regardless of their
    stored width. The ids themselves never leave the task that reads them.
    """
    index, records_uri = _load_index(spark, folder, F.col("start"))
    schema = f"{_POSITION_SCHEMA}, n_tokens long, ids_crc32 long"
    return index.mapInArrow(
        lambda batches: map(_compute_digests, _read_records(batches, records_uri)),
        schema,
    )


def _load_index(
    spark: SparkSession, folder: str, sort_key: Column
) -> tuple[DataFrame, str]:
    """Return the index sorted by `sort_key`, and the URI of the records directory."""
    root = SharedPath(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(str(root / "index"))
    sorted_index = index.repartitionByRange(
        num_shuffle_partitions(index), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_index, (root / "records").uri()


def _compute_digests(records: pa.RecordBatch) -> pa.RecordBatch:
    ids, offsets = arrays.unpack_list_array(records["ids"])
    checksums = [
        zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
    ]
    return (
        records.drop_columns("ids")
        .append_column("n_tokens", pa.array(np.diff(offsets)))
        .append_column("ids_crc32", pa.array(checksums, pa.int64()))
    )


def _file_name(shard: int) -> str:
    return f"part-{shard:05d}.tfrecord"


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: SubwordEncoder,
    eos_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield its index, with `start` relative to the shard.

    Records go to a temporary file that is renamed on completion, so task retries are safe.
    """
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, folder = resolve_filesystem(uri)
    filesystem.create_dir(folder)
    shard = TaskContext.get().partitionId()
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    n_ids = 0
    with filesystem.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            position, lengths = file.tell(), []
            for texts in arrays.text_slices(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids.astype(id_type), offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                file.write(
                    encode_tfrecords(
                        [ids[start:end].tobytes() for start, end in pairwise(offsets)]
                    )
                )
                lengths.append(np.diff(offsets))
            n_tokens = np.concatenate(lengths)
            sizes = n_tokens * id_type.itemsize + FRAME_BYTES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": n_ids + arrays.lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": position + arrays.lengths_to_offsets(sizes)[:-1],
                    "id_bytes": np.full(len(batch), id_type.itemsize, np.int32),
                }
            )
            n_ids += n_tokens.sum()
    filesystem.move(temp_path, f"{folder}/{_file_name(shard)}")


def _read_records(index: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(uri)
    for batch in index:
        id_bytes = batch["id_bytes"][0].as_py()
        record_sizes = batch["n_tokens"].to_numpy() * id_bytes + FRAME_BYTES
        for row_slice in arrays.slices_by_size(record_sizes):
            entries = batch[row_slice]
            sizes = record_sizes[row_slice]
            shards = entries["shard"].to_numpy()
            offsets = entries["offset"].to_numpy()
            records = [b""] * len(entries)
            for shard in np.unique(shards):
                shard_rows = np.flatnonzero(shards == shard)
                with filesystem.open_input_file(
                    f"{folder}/{_file_name(shard)}"
                ) as file:
                    for row, record in zip(
                        shard_rows,
                        _read_byte_ranges(file, offsets[shard_rows], sizes[shard_rows]),
                    ):
                        records[row] = record
            ids = np.frombuffer(
                b"".join(decode_tfrecords(records)), f"<u{id_bytes}"
            ).astype(np.int32)
            id_lists = arrays.list_array(
                ids, arrays.lengths_to_offsets(entries["n_tokens"].to_numpy())
            )
            yield entries.select(["doc_id", "start"]).append_column("ids", id_lists)


def _read_byte_ranges(
    file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the given byte ranges of a file, coalescing adjacent ranges into a single read."""
    packed_offsets = arrays.lengths_to_offsets(sizes)
    for first, last in pairwise(arrays.run_offsets(offsets - packed_offsets[:-1])):
        content = file.read_at(
            packed_offsets[last] - packed_offsets[first], offsets[first]
        )
        for start, end in pairwise(
            packed_offsets[first : last + 1] - packed_offsets[first]
        ):
            yield content[start:end]
