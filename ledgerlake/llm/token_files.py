"""Token files: fixed-width bit packing of token ids, in document order.

Every id takes the bits that the largest id of the vocabulary needs, so id
``i`` of a block starts at bit ``i * width`` and any stretch can be unpacked by
numpy without reading what lies before it. A file set is a folder of Parquet
files, so that any storage Spark writes to will do and a lost task leaves no
half-written file. One row is one block of whole documents:

- ``shard``, ``block``: the file part and the block's number in it; together
  they sort like ``doc_id``
- ``start``: ids of the shard before the block; ``n_ids``: ids in it
- ``doc_ids``, ``doc_starts``: the documents and where each begins in the block
- ``width``: bits per id; ``payload``: the ids, lowest bit first
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents
from ledgerlake.llm.wordwise import encoded_documents
from ledgerlake.session import work_dir

#: A block is closed once it holds this many ids; a longer document is a block of its own size.
BLOCK_IDS = 1 << 18
#: Widths that numpy stores as they are.
PLAIN_WIDTHS = {8: "u1", 16: "<u2", 32: "<u4"}

BLOCK_SCHEMA = ("shard int, block int, start long, n_ids long, doc_ids array<long>, "
                "doc_starts array<long>, width int, payload binary")


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` as one bit string, lowest bit first, padded to whole bytes."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"an id needs more than {width} bits")
    if width in PLAIN_WIDTHS:
        return ids.astype(PLAIN_WIDTHS[width]).tobytes()
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack_ids(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, reading only the bytes that hold them."""
    if width in PLAIN_WIDTHS:
        return np.frombuffer(payload, PLAIN_WIDTHS[width], count, start * width // 8).astype("<u4")
    first, skip = divmod(start * width, 8)
    octets = np.frombuffer(payload, np.uint8, -(-(skip + count * width) // 8), first)
    bits = np.zeros((count, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(octets, bitorder="little")[skip:skip + count * width].reshape(count, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, close each with ``end_id`` and write them in ascending ``doc_id`` order.

    Null or empty texts hold just the end id. Rows that share an id are kept,
    in no particular order among themselves; a null id comes first. An empty
    table writes an empty file set. Other columns are not read.
    """
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    parsed = json.loads(content)
    largest = max([end_id, *parsed["model"]["vocab"].values(),
                   *(t["id"] for t in parsed.get("added_tokens", []))])
    width = max(1, largest.bit_length())
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)

    def blocks(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            nonlocal block, start
            doc_ids, *numbers = zip(*held, strict=True)
            ids, lengths = map(np.concatenate, numbers)
            held.clear()
            row = {"shard": shard, "block": block, "start": start, "n_ids": len(ids),
                   "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "doc_starts": np.cumsum(lengths) - lengths, "width": width,
                   "payload": pack_ids(ids, width)}
            block, start = block + 1, start + len(ids)
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        size = 0
        for doc_ids, ids, ends in encoded_documents(source, tokenizer.value, end_id):
            first = 0
            while first < len(doc_ids):
                # Whole documents up to the one that fills the block.
                last = min(len(doc_ids), int(np.searchsorted(ends, ends[first] + BLOCK_IDS - size)))
                last = max(last, first + 1)
                held.append((doc_ids[first:last], ids[ends[first]:ends[last]], np.diff(ends[first:last + 1])))
                size += ends[last] - ends[first]
                first = last
                if size >= BLOCK_IDS:
                    yield close()
                    size = 0
        if held:
            yield close()

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a file set, ``start`` now counting the ids of all documents before the block."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    # One row per shard: the running total needs a single small task.
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return blocks.join(F.broadcast(before), "shard") \
        .withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document, ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"], row["width"], 0, row["n_ids"])
                starts = np.array(row["doc_starts"], dtype=np.int64)
                octets = np.append(starts, row["n_ids"]) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array(np.diff(octets) // 4),
                     pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
                         None, pa.py_buffer(octets.astype(np.int32)), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return read_token_blocks(spark, path).select("start", "n_ids", "doc_ids", "doc_starts", "width", "payload") \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_token_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole file set, for samplers that jump about.

    Only the blocks that overlap the range are read; fewer ids come back at the end.
    """
    rows = read_token_blocks(spark, path).where(
        (F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)) \
        .select("start", "n_ids", "width", "payload").orderBy("start").collect()
    parts = []
    for r in rows:
        first = max(0, start - r["start"])
        last = min(r["n_ids"], start + count - r["start"])
        parts.append(unpack_ids(bytes(r["payload"]), r["width"], first, last - first))
    return np.concatenate(parts) if parts else np.empty(0, dtype="<u4")


@corpus_job
def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document to token files, then read back where it lies and a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-files") + "/files"
    write_token_files(read_documents(spark, tables_dir), path,
                      os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
