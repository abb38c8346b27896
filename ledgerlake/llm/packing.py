"""Pack tokenised documents into training sequences with minimum bin slack.

Every document is cut into full windows and a remainder. The remainders of a
group of documents form a multiset of lengths; a window is seeded with the
longest one left and filled by subset-sum dynamic programming over the rest,
reachable sums being the bits of one integer. Backtracking gives how many
pieces of each length the window takes, and the same mixture is repeated for as
long as the counts allow, so the work depends on the number of different
lengths rather than of documents. Pieces that no mixture brings close to the
capacity are cut to fill their windows, and the last tokens of a group go to
sequences whose lengths are powers of two, which need no padding.

Groups are packed where their documents lie: no text or token is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents
from ledgerlake.llm.wordwise import encoded_documents

CAPACITY = 2048
#: Padding a window may keep before one of its documents is cut instead.
MAX_SLACK = 8
#: Tokens packed together; a task holds one group in memory (4 bytes a token).
GROUP_TOKENS = 1 << 21
ROWS_PER_BATCH = 2000
#: Room for the sequences of one partition in ``sequence_id``.
PARTITION_SHIFT = 33

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def best_filling(counts: dict[int, int], room: int) -> tuple[int, dict[int, int]]:
    """The largest sum up to ``room`` of available lengths, and how many of each length make it.

    ``counts`` maps a length to the pieces left of it. Long pieces are tried
    first, so that short ones stay for the gaps of later windows.
    """
    mask = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reachable >> room & 1:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= reachable << (length * take) & mask
            left, take = left - take, take * 2
        if reachable >> room & 1:
            break
    total = at = reachable.bit_length() - 1
    used: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + take
            at -= length * take
    return total, used


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY,
                 max_slack: int = MAX_SLACK) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """``(mixtures, rest)``: mixtures of lengths with the number of windows of each, and what no mixture takes."""
    left = {length: n for length, n in counts.items() if n}
    mixtures, rest = [], {}
    while left:
        longest = max(left)
        others = dict(left)
        others[longest] -= 1
        total, mixture = best_filling({k: n for k, n in others.items() if n}, capacity - longest)
        if capacity - longest - total > max_slack:
            rest[longest] = left.pop(longest)
            continue
        mixture[longest] = mixture.get(longest, 0) + 1
        times = min(left[k] // n for k, n in mixture.items())
        mixtures.append((mixture, times))
        for k, n in mixture.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return mixtures, rest


def place_pieces(lengths: np.ndarray, capacity: int = CAPACITY,
                 max_slack: int = MAX_SLACK) -> np.ndarray:
    """Rows ``(place, length, sequence, offset)`` that cover documents of the given lengths.

    ``place`` counts tokens over the documents laid end to end. Rows come in
    order of place; sequences are numbered from 0.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    full = lengths // capacity
    docs = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)
    rows = [np.column_stack([starts[docs] + nth * capacity, np.full(len(docs), capacity),
                             np.arange(len(docs)), np.zeros(len(docs), dtype=np.int64)])]
    sequence = len(docs)

    remainder = lengths % capacity
    places = starts + full * capacity
    order = np.argsort(remainder, kind="stable")
    order = order[remainder[order] > 0]
    sizes, first, many = np.unique(remainder[order], return_index=True, return_counts=True)
    pools = {int(s): places[order[f:f + n]] for s, f, n in zip(sizes, first, many, strict=True)}
    taken = dict.fromkeys(pools, 0)
    mixtures, rest = plan_windows({s: len(p) for s, p in pools.items()}, capacity, max_slack)
    for mixture, times in mixtures:
        numbers, offset = np.arange(sequence, sequence + times), 0
        for length, n in mixture.items():
            own = pools[length][taken[length]:taken[length] + n * times]
            taken[length] += n * times
            rows.append(np.column_stack([own, np.full(len(own), length), np.tile(numbers, n),
                                         np.repeat(offset + length * np.arange(n), times)]))
            offset += length * n
        sequence += times

    # The rest is laid end to end and cut at window borders, then at powers of two.
    places, sizes = [], []
    for length in sorted(rest, reverse=True):
        own = pools[length][taken[length]:]
        places.append(own)
        sizes.append(np.full(len(own), length))
    if places:
        places, sizes = np.concatenate(places), np.concatenate(sizes)
        ends = np.cumsum(sizes)
        total = int(ends[-1])
        borders = list(range(0, total - total % capacity + 1, capacity))
        short = total % capacity
        for bit in reversed(range(short.bit_length())):
            if short >> bit & 1:
                borders.append(borders[-1] + (1 << bit))
        borders = np.array(borders)
        cuts = np.union1d(borders, ends)
        begin, length = cuts[:-1], np.diff(cuts)
        piece = np.searchsorted(ends, begin, side="right")
        window = np.searchsorted(borders, begin, side="right") - 1
        rows.append(np.column_stack([places[piece] + begin - (ends - sizes)[piece], length,
                                     sequence + window, begin - borders[window]]))
    out = np.concatenate(rows)
    return out[np.argsort(out[:, 0], kind="stable")]


def _packed(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, first_sequence: int,
            capacity: int, max_slack: int) -> tuple[pa.RecordBatch, int]:
    pieces = place_pieces(lengths, capacity, max_slack)
    ends = np.cumsum(lengths)
    doc = np.searchsorted(ends, pieces[:, 0], side="right")
    octets = np.append(pieces[:, 0], len(ids)) * 4
    tokens = pa.BinaryArray.from_buffers(
        pa.binary(), len(pieces),
        [None, pa.py_buffer(octets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
    columns = [doc_ids.take(pa.array(doc)), pieces[:, 0] - (ends - lengths)[doc], pieces[:, 1], tokens, lengths[doc],
               first_sequence + pieces[:, 2], pieces[:, 3]]
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    batch = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
    return batch, first_sequence + int(pieces[:, 2].max()) + 1


def pack_documents(docs: DataFrame, tokenizer_path: str, *, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   max_slack: int = MAX_SLACK) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a training sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them, ``end_id``
    included. ``sequence_id`` is unique but not consecutive over the table;
    ``offset`` runs without gaps from 0 in each sequence. A null or empty text
    is just the end id; null and repeated ids are packed as documents of their own; an
    empty table gives no row; other columns of ``docs`` are not read.
    ``tokenizer_path`` is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << PARTITION_SHIFT
        held, tokens = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            doc_ids, ids, lengths = zip(*held, strict=True)
            batch, sequence = _packed(pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths),
                                      sequence, capacity, max_slack)
            held.clear()
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                yield batch.slice(start, ROWS_PER_BATCH)

        for doc_ids, ids, ends in encoded_documents(source, tokenizer.value, end_id):
            held.append((doc_ids, ids, np.diff(ends)))
            tokens += len(ids)
            if tokens >= GROUP_TOKENS:
                yield from flush()
                tokens = 0
        if held:
            yield from flush()

    return docs.select(id_col, text_col).mapInArrow(pack, PIECE_SCHEMA)


@corpus_job
def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_documents(spark, tables_dir),
                            os.path.join(folder, "byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
