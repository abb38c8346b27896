"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample (Gong and Lazebnik's iterative
quantisation) turn every vector into a balanced binary code whose bits differ
in proportion to the angle between vectors. Each table indexes the vectors by
bits of its own, which no other table reads; vectors that meet in a table are
compared with their original numbers. The number of tables follows from the
wanted recall: two vectors just similar enough must meet at least once with
that probability, and closer ones meet almost surely.

Equal vectors are one entry of the index. A bucket that still holds many is
split into blocks, and every pair of blocks is a task of its own, so no bucket
lands whole in one task. Tasks return one row per vector and bucket (how many
links, and the smallest vector it is joined to there), never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job
from ledgerlake.llm.components import connected_components
from ledgerlake.sources.tables import read_table

LEAST_COSINE = 0.9
RECALL = 0.97
#: Vectors the rotations are learned from, and made-up neighbours their recall is measured with.
SAMPLE = 10_000
ROTATION_STEPS = 30
#: Directions learned together; wider vectors are seen through random subspaces of this width.
ROTATION_BITS = 64
#: Vectors a bucket should hold on average; sets how many bits a table reads.
BUCKET_VECTORS = 32
#: Vectors compared with each other at a time.
BLOCK = 1000


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator, steps: int = ROTATION_STEPS) -> np.ndarray:
    """Orthogonal directions, one per column, whose signs are balanced codes of the given unit vectors.

    Every call starts from a random rotation; without ``steps`` it stays random.
    """
    dim = vectors.shape[1]
    basis = np.linalg.qr(rng.standard_normal((dim, min(dim, ROTATION_BITS))))[0]
    projected = vectors @ basis
    turn = np.eye(basis.shape[1])
    for _ in range(steps if len(vectors) > 1 else 0):
        signs = np.where(projected @ turn >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(signs.T @ projected)
        turn = (u @ v).T
    return basis @ turn


def plan_tables(count: int, cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """How many bits a table reads, and how many tables independent bits need for the wanted recall."""
    width = min(32, max(4, math.ceil(math.log2(max(count, 2) / BUCKET_VECTORS))))
    meet = (1 - math.acos(min(cosine, 1 - 1e-6)) / math.pi) ** width
    return width, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _neighbours(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one at exactly ``cosine``, in a random direction."""
    aside = rng.standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + math.sqrt(1 - min(1.0, cosine * cosine)) * aside


def learn_tables(vectors: np.ndarray, count: int, cosine: float = LEAST_COSINE, recall: float = RECALL,
                 seed: int = 0) -> np.ndarray:
    """The directions whose signs each table reads, as ``tables x dimension x bits``, for ``count`` vectors.

    ``vectors`` is a sample of them. Rotations learned from few dimensions
    resemble each other, so that their tables miss the same pairs. Random
    rotations are therefore added until made-up neighbours at ``cosine`` meet
    as often as wanted.
    """
    rng = np.random.default_rng(seed)
    width, planned = plan_tables(count, cosine, recall)
    # Recall is measured on vectors that no rotation was learned from.
    vectors, known = vectors[::2], vectors[1::2]
    known = known if len(known) else rng.standard_normal((SAMPLE, vectors.shape[1]))
    first = known[rng.integers(len(known), size=SAMPLE)]
    first = first / np.linalg.norm(first, axis=1, keepdims=True)
    second = _neighbours(first, cosine, rng)
    met = np.zeros(SAMPLE, dtype=bool)
    tables: list[np.ndarray] = []
    unread = np.empty((vectors.shape[1], 0))
    while len(tables) < planned or met.mean() < recall:
        while unread.shape[1] < width:
            steps = ROTATION_STEPS if len(tables) < planned else 0
            unread = np.hstack([unread, learn_rotation(vectors, rng, steps)])
        table, unread = unread[:, :width], unread[:, width:]
        met |= ((first @ table >= 0) == (second @ table >= 0)).all(axis=1)
        tables.append(table)
    return np.stack(tables)


def _keys(vectors: np.ndarray, tables: np.ndarray) -> np.ndarray:
    places = 1 << np.arange(tables.shape[2], dtype=np.int64)
    return np.stack([(vectors @ table >= 0) @ places for table in tables], axis=1)


def _links(a: pd.DataFrame, b: pd.DataFrame, table: int, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked vectors that have not met in an earlier table."""
    x, y = np.stack(a["vector"]), np.stack(b["vector"])
    i, j = np.nonzero(x @ y.T >= cosine)
    if same:
        i, j = i[i < j], j[i < j]
    keys_a, keys_b = np.stack(a["keys"]), np.stack(b["keys"])
    fresh = np.ones(len(i), dtype=bool)
    for earlier in range(table):
        fresh &= keys_a[i, earlier] != keys_b[j, earlier]
    return i[fresh], j[fresh]


def _joined(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node it is connected to."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
        if (least == before).all():
            return least


def link_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row: similar vectors found and the smallest id reachable.

    Only pairs whose cosine in double precision is at least ``cosine`` are
    links. Vectors that are null, empty, zero or hold null or non-finite
    numbers link with nothing, and vectors of different length never link.
    Rows that share an id are compared like others; rows without an id are
    left out. Other columns are not read.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce((F.size("vector") > 0) & (norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")) \
        .withColumn("unit", F.transform("vector", lambda x: x / norm)).checkpoint()

    sizes = {r["dim"]: r["n"] for r in classes.groupBy(F.size("vector").alias("dim"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").toPandas()["unit"]
    tables = {dim: learn_tables(np.stack(own) if (own := [v for v in sample if len(v) == dim])
                                else np.empty((0, dim)), count, cosine, recall) for dim, count in sizes.items()}

    def index(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            for dim, own in frame.groupby(frame["unit"].map(len)):
                keys = _keys(np.stack(own["unit"]), tables[dim])
                for t in range(keys.shape[1]):
                    yield pd.DataFrame({"dim": dim, "table": t, "key": keys[:, t], "node": own["node"].to_numpy(),
                                        "copies": own["copies"].to_numpy(), "vector": own["unit"].to_numpy(),
                                        "keys": list(keys)})

    places = "dim int, table int, key long"
    entries = classes.select("node", "copies", "unit").mapInPandas(
        index, f"{places}, node long, copies long, vector array<double>, keys array<long>")
    bucket = ["dim", "table", "key"]
    blocks = entries.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Block r of a bucket meets every block of it: one task group per pair of blocks.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = entries.join(blocks.where("blocks > 1"), bucket, "left").fillna(1, ["blocks"]) \
        .withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, table, _, low, high = key
        frame = frame.sort_values("node", ignore_index=True)
        first, second = np.flatnonzero(frame["block"] == low), np.flatnonzero(frame["block"] == high)
        found_i, found_j = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for a in range(0, len(first), BLOCK):
            for b in range(a if low == high else 0, len(second), BLOCK):
                rows_a, rows_b = first[a:a + BLOCK], second[b:b + BLOCK]
                i, j = _links(frame.iloc[rows_a], frame.iloc[rows_b], table, low == high and a == b, cosine)
                found_i.append(rows_a[i])
                found_j.append(rows_b[j])
        i, j = np.concatenate(found_i), np.concatenate(found_j)
        copies, nodes = frame["copies"].to_numpy(), frame["node"].to_numpy()
        links = np.zeros(len(frame), dtype=np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        out = pd.DataFrame({"node": nodes, "links": links, "joined": nodes[_joined(len(frame), i, j)]})
        return out[links > 0]

    found = placed.groupBy(*bucket, "low", "high").applyInPandas(
        compare, "node long, links long, joined long").checkpoint()
    components = connected_components(found.where("node <> joined").select("node", "joined"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


@corpus_job
def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its links, its group, and whether it stays as the group's first."""
    found = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
