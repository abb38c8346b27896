"""Content identities of tables that ignore row order and file layout."""

from __future__ import annotations

import hashlib
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import ResumableSha256, canonical_json

# 64 hex digits of a SHA-256 digest cut into lanes of at most 15 hex digits,
# so each lane fits a long and lane sums stay exact in decimal(38,0).
_LANES = [(1, 15), (16, 15), (31, 15), (46, 15), (61, 4)]
#: What ``content_fingerprint`` gives for a table without rows.
EMPTY_FINGERPRINT = hashlib.sha256(":".join("0" * (len(_LANES) + 1)).encode()).hexdigest()


def row_digests(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``digest`` per row: hex SHA-256 of the row's canonical JSON (keys sorted, nulls kept)."""
    return df.select(F.sha2(canonical_json(df, columns), 256).alias("digest"))


def content_fingerprint(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row (rows, fingerprint): an order-free multiset hash computed by pure aggregation.

    Each row digest is split into lanes whose sums over all rows (exact decimals)
    are hashed together with the row count. Partial aggregation means no sort,
    no shuffle of rows and no single task holding the table.
    """
    return digest_fingerprint(row_digests(df, columns))


def digest_fingerprint(d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``content_fingerprint`` over a ready column ``digest`` of hex SHA-256 values, one row per group of ``by``."""
    lanes = [F.conv(F.substring("digest", start, length), 16, 10).cast("decimal(38,0)")
             for start, length in _LANES]
    sums = d.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                 *[F.coalesce(F.sum(x), F.lit(0).cast("decimal(38,0)")).alias(f"l{i}")
                   for i, x in enumerate(lanes)])
    text = F.concat_ws(":", F.col("rows").cast("string"),
                       *[F.col(f"l{i}").cast("string") for i in range(len(lanes))])
    return sums.select(*by, F.col("rows").cast("bigint"), F.sha2(text, 256).alias("fingerprint"))


def sorted_digest_fingerprint(df: DataFrame, columns: list[str] | None = None) -> tuple[int, str]:
    """(rows, SHA-256 of the ascending sorted row digests, each followed by a newline).

    The digests are sorted by Spark (range partitioned). One partition after the
    other is hashed by a task that goes on where the task before it stopped, so
    only the hash's state passes between them and no process holds more than a
    stretch of one partition. The hash is inherently sequential; prefer
    ``content_fingerprint`` where only an order-free identity is needed.
    """
    digests = row_digests(df, columns).orderBy("digest").rdd
    rows, h = 0, ResumableSha256()
    for partition in range(digests.getNumPartitions()):
        [(n, state)] = digests.context.runJob(digests, _hash_lines(h.state()), [partition])
        rows, h = rows + n, ResumableSha256(state)
    return rows, h.hexdigest()


def _hash_lines(state: bytes):
    """A function that hashes the digests of one partition, starting from ``state``."""
    def advance(rows):
        n, h = 0, ResumableSha256(state)
        while lines := [row[0] + "\n" for row in islice(rows, 10_000)]:
            h.update("".join(lines).encode("ascii"))
            n += len(lines)
        return [(n, h.state())]
    return advance
