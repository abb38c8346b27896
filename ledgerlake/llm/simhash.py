"""Near-duplicate documents by SimHash, linked through an index of fingerprint bytes.

A fingerprint has eight bytes, so two fingerprints that differ in at most
``max_bits`` bits agree in at least ``8 - max_bits`` byte positions. Tallying
agreeing positions pair by pair from one posting list per byte value would
touch 1/256 of the corpus per fingerprint. The index therefore keys its
postings by whole combinations of ``8 - max_bits`` positions: meeting in one
posting means that the tally has reached the guaranteed minimum. Members of a
posting can differ only in the remaining bytes, so a posting stays small
however many documents there are; each surviving pair is verified on all 64
bits. Documents with equal fingerprints are one entry of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents
from ledgerlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text needs no more memory.
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if more than half the shingle hashes set it.

    Shingles are runs of ``shingle_words`` words (split at ASCII white space,
    A-Z in lower case), repeats included; a shorter text is one shingle and a
    text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    if len(words) <= shingle_words:
        return digest(b" ".join(words), seed)
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.fromiter((digest(b" ".join(s), seed) for s in shingles), dtype="<u8",
                         count=len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint as a signed long; null text counts as empty.

    Columns named in ``carry`` follow unchanged.
    """
    rows = docs.select(id_col, text_col, *carry)
    carried = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint_of(t or b"", shingle_words) for t in texts], dtype="<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints.view("<i8")), *batch.columns[2:]],
                names=["doc_id", "fingerprint", *carry])

    return rows.mapInArrow(batches, "doc_id long, fingerprint long" + carried)


def _byte_mask(omitted: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * i) for i in range(8) if i not in omitted)
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(x, y)`` node pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row ``(fingerprint, node)`` per distinct fingerprint.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must lie between 0 and 7")
    postings = prints.select("node", "fingerprint", F.posexplode(F.array(
        [F.col("fingerprint").bitwiseAND(F.lit(_byte_mask(omitted)))
         for omitted in combinations(range(8), max_bits)])).alias("positions", "shared"))
    x, y = postings.alias("x"), postings.alias("y")
    bits = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    return x.join(y, (F.col("x.positions") == F.col("y.positions"))
                  & (F.col("x.shared") == F.col("y.shared"))
                  & (F.col("x.node") < F.col("y.node")) & (bits <= max_bits)) \
        .select(F.col("x.node").alias("x"), F.col("y.node").alias("y")).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component_id, group)`` per document, linked documents sharing a group.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits, so the document with ``doc_id = component_id`` is the one
    to keep; ``group`` names the same group by one of its fingerprints. Texts without words have fingerprint zero and link like any
    other. Repeated ids give repeated rows; groups in which no row has an id have
    no ``component_id``; an empty table gives no row. Columns named in ``carry``
    follow, others are not read.
    """
    prints = fingerprints(docs, id_col=id_col, text_col=text_col,
                          shingle_words=shingle_words, carry=carry).checkpoint()
    # Ids may repeat, so the graph links fingerprints; the ids of a group are looked at once it is known.
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    components = connected_components(fingerprint_links(groups.select("fingerprint", F.col("fingerprint").alias("node"))))
    groups = groups.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    first = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(first, "group"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id", "group", *carry)


@corpus_job
def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
