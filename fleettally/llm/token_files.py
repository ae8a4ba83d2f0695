"""Read and write a corpus as shards of Huffman-encoded token ids, sorted by ``doc_id``.

All shards share one Huffman code, built from corpus-wide token frequencies. Each shard is
self-contained and uses the following little-endian layout::

    magic, then uint64 counts: documents, null doc_ids, code table entries, tokens per block
    int64 per document: doc_id            int64 per document: token count
    int64 per block: starting bit offset
    uint8 per token id: code length
    encoded bitstream, most significant bit first
    uint32: CRC-32 of all the above

The ``manifest`` Parquet table lists each shard's ``name``, ``n_tokens`` and ``start`` (the token
count of all preceding shards). It is written last, and its ``_SUCCESS`` file marks the folder as
complete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64

from fleettally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    chunk_by_size,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from fleettally.llm.files import open_file, write_files
from fleettally.llm.frames import (
    SLICE_SIZE,
    make_batch_udf,
    group_batches,
    slice_batches,
    materialize,
    sanitize_text,
)
from fleettally.llm.huffman import HuffmanCode, code_lengths
from fleettally.llm.tokenizer import BatchTokenizer
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import SUCCESS_MARKER
from fleettally.sources.scratch import create_scratch_folder

MAGIC = b"HUFTOK01"
MANIFEST = "manifest"

_HEADER_FORMAT = "<8s4Q"
_ENCODE_BATCH_SIZE = 1 << 17
_SHARDS_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer: BatchTokenizer,
    eos_id: int = 0,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    shard_bytes: int = 16 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write encoded shards of about ``shard_bytes``.

    Null text is treated as empty. Rows with a null ``doc_id`` sort first. Rows with the same
    ``doc_id`` are all kept, in an order determined only by their text. The output folder must be
    empty.
    """
    spark = docs.sparkSession
    id_type = tokenizer.id_type

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )

    ids = make_batch_udf(tokenize, "binary")(sanitize_text()).alias("ids")
    with create_scratch_folder(spark, "coded-ids") as encoded_folder:
        with create_scratch_folder(spark, "token-ids") as ids_folder:
            sequences = materialize(
                docs.select(col("doc_id").cast("long"), ids), ids_folder
            )
            counts = _id_counts(sequences, id_type)
            code = HuffmanCode(code_lengths(counts, max_code_bits), block_tokens)
            encoded = materialize(
                _encode_sequences(sequences, id_type, code), encoded_folder
            )

        def write_next_shard(
            stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
        ) -> int:
            shard_batches = next(group_batches(batches, 2 * shard_bytes))
            return _write_shard(stream, pa.concat_batches(shard_batches), code)

        n_partitions = max(
            int(counts @ code.lengths) // (8 * shard_bytes), _default_parallelism(spark)
        )
        sort_keys = ["doc_id", xxhash64("bits", "n_tokens")]
        sorted_docs = encoded.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        files = write_files(
            sorted_docs, location, ".tokens", write_next_shard, encoded_folder
        )
        _build_manifest(files, n_partitions).write.parquet(
            Folder(spark, location) / MANIFEST
        )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a complete folder.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, readable with ``numpy.frombuffer``. A corrupt or missing shard fails the job.
    """
    folder = Folder(spark, location).qualified()
    if not folder.has(f"{MANIFEST}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{location} holds no complete set of token shards")
    manifest = spark.read.parquet(folder / MANIFEST)
    base_path = folder.location

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{base_path}/{shard['name']}", shard["start"])

    shards = manifest.repartition(
        max(manifest.count() // _SHARDS_PER_TASK, _default_parallelism(spark))
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_manifest(files: DataFrame, n_tasks: int) -> DataFrame:
    """Compute shard token offsets with a two-level prefix sum, within and across task groups."""

    def exclusive_prefix_sum(window_spec: WindowSpec) -> Column:
        return F.sum("size").over(window_spec) - col("size")

    files = files.withColumn("run", floor(col("task") / isqrt(n_tasks)))
    group_totals = files.groupBy("run").agg(F.sum("size").alias("size"))
    group_offsets = group_totals.select(
        "run", exclusive_prefix_sum(Window.orderBy("run")).alias("run_start")
    )
    start = col("run_start") + exclusive_prefix_sum(
        Window.partitionBy("run").orderBy("name")
    )
    return (
        files.join(group_offsets, "run")
        .select("name", "size", start)
        .toDF("name", "n_tokens", "start")
    )


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _id_counts(sequences: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Count each token id. The data collected to the driver is bounded by the vocabulary size."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            counts = np.bincount(flatten_bytes(batch["ids"])[0].view(id_type))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = sequences.select("ids").mapInArrow(count_ids, "id long, n long")
    ids, totals = (
        column.to_numpy() for column in partial_counts.groupBy("id").sum("n").toArrow()
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_sequences(
    sequences: DataFrame, id_type: np.dtype, code: HuffmanCode
) -> DataFrame:
    def encode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        offsets //= id_type.itemsize
        bits, byte_offsets, checkpoints = code.encode(data.view(id_type), offsets)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            bits=to_binary_array(bits, byte_offsets),
            checkpoints=to_list_array(
                checkpoints, lengths_to_offsets(code.block_counts(np.diff(offsets)))
            ),
        )

    schema = "n_tokens long, bits binary, checkpoints array<long>"
    encoded = make_batch_udf(encode, schema, _ENCODE_BATCH_SIZE)("ids").alias("coded")
    return sequences.select("doc_id", encoded).select("doc_id", "coded.*")


def _write_shard(stream: pa.NativeFile, docs: pa.RecordBatch, code: HuffmanCode) -> int:
    bits, byte_offsets = flatten_bytes(docs["bits"])
    checkpoints, block_offsets = flatten_lists(docs["checkpoints"])
    n_tokens = docs["n_tokens"].to_numpy()
    doc_ids = docs["doc_id"]
    header_fields = len(docs), doc_ids.null_count, len(code.lengths), code.block_tokens
    sections = [
        struct.pack(_HEADER_FORMAT, MAGIC, *header_fields),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        n_tokens.astype("<i8"),
        (checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))).astype(
            "<i8"
        ),
        code.lengths,
        bits,
    ]
    checksum = 0
    for section in sections:
        stream.write(section)
        checksum = zlib.crc32(section, checksum)
    stream.write(checksum.to_bytes(4, "little"))
    return int(n_tokens.sum())


def _read_shard(path: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        content = memoryview(file.read())
    if content[:8] != MAGIC or zlib.crc32(content[:-4]) != int.from_bytes(
        content[-4:], "little"
    ):
        raise ValueError(f"{path} is not an intact token shard")

    reader = pa.BufferReader(content)
    header = reader.read(struct.calcsize(_HEADER_FORMAT))
    _, n_docs, n_null_ids, n_symbols, block_tokens = struct.unpack(
        _HEADER_FORMAT, header
    )
    doc_ids, n_tokens = np.frombuffer(reader.read(16 * n_docs), "<i8").reshape(2, -1)
    block_offsets = lengths_to_offsets(-(-n_tokens // block_tokens))
    checkpoints = np.frombuffer(reader.read(8 * block_offsets[-1]), "<i8")
    code = HuffmanCode(np.frombuffer(reader.read(n_symbols), np.uint8), block_tokens)
    bits = np.frombuffer(content[reader.tell() :], np.uint8)

    doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
    starts = token_offset + lengths_to_offsets(n_tokens)
    for chunk in chunk_by_size(n_tokens, SLICE_SIZE // 2):
        ids = code.decode(
            bits,
            checkpoints[block_offsets[chunk.start] : block_offsets[chunk.stop]],
            n_tokens[chunk],
        )
        yield pa.record_batch(
            [
                doc_ids[chunk],
                starts[chunk],
                n_tokens[chunk],
                to_binary_array(ids, lengths_to_offsets(n_tokens[chunk])),
            ],
            names=["doc_id", "start", "n_tokens", "ids"],
        )
