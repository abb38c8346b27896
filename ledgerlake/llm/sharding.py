"""Places for documents in a storage cluster, found by descending a weighted hash tree.

The cluster is a tree of regions, racks and shards. On each level every child of
the node reached draws a number from the hash of the document's key and its own
name, spread so that a child with twice the weight wins twice as often; the
smallest draw wins. A draw depends on nothing but key, child and weight. If a
weight grows, documents therefore move only into that child, and all others keep
their place: movement stays within the subtrees whose weights changed.

Everything here is Spark SQL. No table of places has to be kept: the key and the
tree say where a document is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.stats import PLACE_BITS
from ledgerlake.session import table_job
from ledgerlake.sources.tables import read_table

SHARDS = 40
#: Bytes that a stored document takes besides its text.
OVERHEAD = 16
LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """One shard with the numbers of its rack and region, each unique in the cluster."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_cluster(shards: int = SHARDS, added: int = 0, racks_per_region: int = 2,
                 shards_per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards in full racks and regions, and ``added`` later ones.

    A later shard forms a rack and region of its own, so that it takes documents
    from everywhere but changes no place among the others.
    """
    cluster = [Shard(n // shards_per_rack // racks_per_region, n // shards_per_rack, n) for n in range(shards)]
    region, rack = (cluster[-1].region + 1, cluster[-1].rack + 1) if cluster else (0, 0)
    return cluster + [Shard(region + n, rack + n, shards + n) for n in range(added)]


def _children(cluster: list[Shard], level: int) -> dict[int, dict[int, float]]:
    """For every node above ``level`` its children there with the summed weight of their shards."""
    found: dict[int, dict[int, float]] = {}
    for shard in cluster:
        if shard.weight > 0:
            siblings = found.setdefault(shard[level - 1] if level else 0, {})
            siblings[shard[level]] = siblings.get(shard[level], 0.0) + shard.weight
    return found


def _winner(key: Column, level: int, parent: Column, children: dict[int, dict[int, float]]) -> Column:
    """The child of ``parent`` with the smallest draw for ``key``."""
    choices = F.create_map(*[x for node, below in children.items() for x in (F.lit(node), F.array(*[
        F.struct(F.lit(child).alias("child"), F.lit(weight).alias("weight")) for child, weight in below.items()]))])

    def draw(choice: Column) -> Column:
        number = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), choice["child"]), 11) + 1
        return F.struct((-F.log(number / F.lit(2.0 ** 53)) / choice["weight"]).alias("draw"),
                        choice["child"].alias("child"))

    return F.array_min(F.transform(choices[parent], draw))["child"]


def with_place(docs: DataFrame, key: str, cluster: list[Shard], into: str = "place") -> DataFrame:
    """Add ``into``: the region, rack and shard of each row, as a struct.

    Rows with equal keys share a shard, and so do all rows without a key. Shards
    of weight zero get nothing; a cluster without any weight is an error.
    """
    if not any(shard.weight > 0 for shard in cluster):
        raise ValueError("the cluster has no shard with a weight above zero")
    steps = [f"_{into}_{name}" for name in LEVELS]
    placed = docs
    for level, step in enumerate(steps):
        parent = F.col(steps[level - 1]) if level else F.lit(0)
        placed = placed.withColumn(step, _winner(F.col(key), level, parent, _children(cluster, level)))
    return placed.withColumn(into, F.struct(*[F.col(s).alias(n) for s, n in zip(steps, LEVELS, strict=True)])) \
        .drop(*steps)


def with_slots(placed: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Add ``into``: the rows of each shard numbered from 0 without gaps.

    A task numbers the rows of one shard within one partition of the input, so a
    shard or key that holds many rows is numbered by many tasks.
    """
    rows = placed.checkpoint().withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_row", PLACE_BITS))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows")) \
        .select(shard, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row")) - 1
    return rows.join(before, [shard, "_part"]).withColumn(into, (F.col("_before") + place).cast("long")) \
        .select(*placed.columns, into)


def shard_documents(docs: DataFrame, cluster: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, region, rack, shard, slot, grown_shard)`` for every document.

    ``size`` is what the document takes in its shard, ``slot`` its number there,
    and ``grown_shard`` its shard in the cluster ``grown`` (null without one). A
    null text is stored as an empty one. Repeated rows are stored as often as
    they occur, in the same shard; an empty table gives no rows. Texts are read
    once and never shuffled, and other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    stored = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_place(stored, "doc_id", cluster)
    later = F.lit(None).cast("int")
    if grown is not None:
        placed, later = with_place(placed, "doc_id", grown, into="later"), F.col("later.shard")
    return with_slots(placed.select(*stored.columns, "place.*", later.alias("grown_shard"))) \
        .select(*stored.columns, *LEVELS, "slot", "grown_shard")


@table_job
def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of all ``documents`` in forty shards, and where each would be with one more."""
    docs = read_table(spark, tables_dir, "documents")
    places = shard_documents(docs, even_cluster(), even_cluster(added=1))
    return places.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
                         "region", "rack")
