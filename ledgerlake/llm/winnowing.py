"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``GRAM`` characters is hashed, and from every ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost one on a tie. Two texts
that share a passage of ``GRAM + WINDOW - 1`` characters therefore share a kept
hash, and its position tells where the passage lies in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents

GRAM = 20
WINDOW = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.uint64((1 << 31) - 1)


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A polynomial hash of every run of ``gram`` characters, built from runs of doubling length."""
    block, size = (codes.astype(np.uint64) + np.uint64(1)) * _BASE, 1
    power = np.uint64(0xD6E8FEB86659FD93)
    done, length, rest = None, 0, gram
    while True:
        if rest & 1:
            if done is None:
                done = block
            else:
                n = len(codes) - length - size + 1
                done = done[:n] * power + block[length:length + n]
            length += size
        rest >>= 1
        if not rest:
            break
        block = block[:-size] * power + block[size:]
        power = power * power + np.uint64(2)
        size *= 2
    done = done ^ (done >> np.uint64(29))
    done = done * np.uint64(0xBF58476D1CE4E5B9)
    return done ^ (done >> np.uint64(32))


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, positions)`` kept for a text, in order of position.

    A text shorter than ``gram`` is one run; an empty one keeps nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    with np.errstate(over="ignore"):
        hashes = _gram_hashes(codes, min(gram, len(codes)))
    # Order by hash, then by position from the right, in one number.
    keys = (hashes & ~_PLACES) | (_PLACES - np.arange(len(hashes), dtype=np.uint64))
    window, width = min(window, len(keys)), 1
    while width * 2 <= window:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < window:
        keys = np.minimum(keys[:len(keys) - (window - width)], keys[window - width:])
    places = (_PLACES - (keys & _PLACES)).astype(np.int64)
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return hashes[places], places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the distinct hashes in common over the distinct hashes of each; two empty fingerprints are alike."""
    x, y = set(a.tolist()), set(b.tolist())
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 1.0


def digest(hashes: np.ndarray, places: np.ndarray) -> str:
    """One short string for a whole fingerprint, positions included."""
    return hashlib.blake2b(hashes.astype("<u8").tobytes() + places.astype("<i8").tobytes(), digest_size=16).hexdigest()


def fingerprint_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, hashes, positions)`` per document; a null text counts as empty, other columns are not read."""

    def rows(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            found = [winnow(t or "") for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "hashes": [h.view(np.int64) for h, _ in found],
                                "positions": [p for _, p in found]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInPandas(rows, "doc_id long, hashes array<long>, positions array<long>")


def _with_successors(docs: DataFrame) -> DataFrame:
    """``docs`` in partitions that descend by ``doc_id``, each closed by the first document of the next one.

    Rows get ``borrowed``: true for those closing rows. The partition after the
    last is the first. Cut points are existing ids, so the highest document of
    each partition is known beforehand and only that one is sent twice.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = F.array(*[F.lit((i + 1) / parts) for i in range(parts)])
    row = docs.agg(F.percentile_approx("doc_id", shares, F.lit(max(10_000, 10 * parts))).alias("cuts"),
                   F.max("doc_id").alias("top")).first()
    tops = np.unique(np.array([*(row["cuts"] or []), *([] if row["top"] is None else [row["top"]])], dtype=np.int64))
    count = max(1, len(tops))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        # Ids without a value come last in descending order: in partition 0.
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy(dtype=np.int64)
        own = np.where(known, np.searchsorted(tops, values), 0)
        first = known & np.isin(values, tops)
        return pd.Series([[p, (p + 1) % count] if f else [p] for p, f in zip(own.tolist(), first, strict=True)])

    return docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("borrowed", "part")) \
        .repartitionById(count, F.col("part")) \
        .select("doc_id", "text", (F.col("borrowed") == 1).alias("borrowed")) \
        .sortWithinPartitions("borrowed", F.desc("doc_id"), "text")


def compare_with_next(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints notice that half a document was replaced by the start of the next one.

    Documents are taken in descending order of id, the first following the
    last. The edited text keeps the first half of a document and continues with
    as many characters of the next document as were cut. ``near_edited`` and
    ``near_next`` tell how alike the document is to the edited text and to the
    next document. A null text is empty; rows that share an id follow each
    other in order of their text; rows without an id come last.
    """

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in source:
            out = []
            for doc_id, text, borrowed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                following = (text, winnow(text))
                if waiting is not None:
                    out.append(compared(*waiting, *following))
                waiting = None if borrowed else (doc_id, *following)
                if borrowed:
                    break
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([compared(*waiting, "", winnow(""))], schema=schema)

    def compared(doc_id: int, text: str, own: tuple, next_text: str, next_own: tuple) -> dict:
        cut = len(text) // 2
        edited = text[:len(text) - cut] + next_text[:cut]
        other = winnow(edited)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": digest(*own), "edited_fingerprint": digest(*other),
                "near_edited": likeness(own[0], other[0]), "near_next": likeness(own[0], next_own[0])}

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    ordered = _with_successors(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                           F.coalesce(text_col, F.lit("")).alias("text")))
    return ordered.mapInArrow(rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


@corpus_job
def document_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return compare_with_next(read_documents(spark, tables_dir))
