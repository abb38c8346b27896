"""The tree of shared beginnings of conversations, with totals for every subtree.

Conversations that start with the same turns share the nodes of those turns. A
model that caches what it has read can skip a shared turn, so the tree shows how
much a batch of conversations saves and where.

Subtree totals come from parallel tree contraction. Each round either rakes the
leaves off (their totals are complete and go to their parents) or compresses
chains (nodes with a single child hand their own share to their parent and drop
out, every second one of a chain at a time). A tree of n nodes is gone after a
number of rounds that grows with log n, however deep it is. Then the rounds are
undone in reverse: a node that dropped out of a chain has its own share plus the
total of the child it had.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import with_known_size

#: Turns of one conversation that a task puts in order; longer ones take several tasks.
TURNS_PER_PIECE = 1000
#: Ids joined into one text before the texts of a node are hashed one after the other.
IDS_PER_TEXT = 10_000
_NODE = ["conv_id", "depth"]
_PREFIX = ["depth", "high", "low"]


def _carried(rows: DataFrame, totals: list[Column], names: list[str]) -> DataFrame:
    """Add what the earlier pieces of a conversation add up to; null for its first piece.

    Few conversations have a second piece, so the lookup is small.
    """
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(*[t.alias(n) for t, n in zip(totals, names, strict=True)])
    sums = [(F.sum(n) if n == "turns_before" else F.bit_xor(n)).over(before).alias(n) for n in names]
    later = pieces.select("conv_id", "piece", *sums).where(F.col(names[0]).isNotNull())
    return rows.join(with_known_size(later, "earlier-turns"), ["conv_id", "piece"], "left")


def number_turns(turns: DataFrame, ties: list[str], into: str = "place") -> DataFrame:
    """Number the turns of each conversation from 1 by ``turn`` (null first), then by ``ties``."""
    rows = turns.withColumn("piece", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PIECE), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "piece").orderBy(F.asc_nulls_first("turn"), *ties)
    return _carried(rows, [F.count(F.lit(1))], ["turns_before"]).withColumn(
        into, (F.row_number().over(order) + F.coalesce("turns_before", F.lit(0))).cast("long")) \
        .drop("piece", "turns_before")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, high, low, up_high, up_low, chars)``: each turn with ids of the text up to it and before it.

    An id is the exclusive or of hashes of all turns with their places, 128 bits
    long, so that equal beginnings and no others have equal ids.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    placed = number_turns(turns.select("conv_id", "turn", digest.alias("digest"), F.length(text).alias("chars")),
                          ["digest"], into="depth")
    own = placed.select("conv_id", "depth", "chars", F.floor((F.col("depth") - 1) / TURNS_PER_PIECE).alias("piece"),
                        F.xxhash64("depth", "digest").alias("own_high"), F.xxhash64("digest", "depth").alias("own_low"))
    carried = _carried(own, [F.bit_xor("own_high"), F.bit_xor("own_low")], ["high_before", "low_before"])
    upto = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def prefix(half: str) -> Column:
        return F.bit_xor(f"own_{half}").over(upto).bitwiseXOR(F.coalesce(f"{half}_before", F.lit(0)))

    ids = carried.select("conv_id", "depth", "chars", "own_high", "own_low", prefix("high").alias("high"),
                         prefix("low").alias("low"))
    return ids.select("conv_id", *_PREFIX, F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
                      F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low"), "chars")


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``(depth, high, low, ends_sha256)``: SHA-256 of the rising, comma-joined ids that end at each node.

    Texts of up to ``IDS_PER_TEXT`` ids are joined in parallel. Only the hash,
    whose definition is sequential, reads the texts of a node one after the other.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_TEXT)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = ends.groupBy(*_PREFIX, part.alias("part")).agg(ids.alias("ids"))

    def digests(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for frame in source:
            done = []
            for depth, high, low, text in frame.itertuples(index=False):
                if node != (depth, high, low):
                    if node is not None:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (depth, high, low), hashlib.sha256(text.encode())
                else:
                    sha.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=[*_PREFIX, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*_PREFIX, "ends_sha256"])

    return texts.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "part").select(*_PREFIX, "ids") \
        .mapInPandas(digests, "depth long, high long, low long, ends_sha256 string")


def _precedence(conv_id: str, depth: str) -> Column:
    """Orders the nodes of a chain so that about every second one comes before both neighbours."""
    lowest_bit = F.col(depth).bitwiseAND(-F.col(depth))
    return F.struct(F.when(F.col(depth) > 0, lowest_bit).otherwise(F.lit((1 << 63) - 1)), F.xxhash64(conv_id, depth),
                    F.col(conv_id), F.col(depth))


def _told(live: DataFrame, news: DataFrame) -> DataFrame:
    """The nodes that stay, after each has heard what its neighbours that left have to say."""
    heard = news.groupBy("conv_id", "depth").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"), F.sum("kids").alias("more_kids"),
        F.bit_xor("kid_conv").alias("swap_conv"), F.bit_xor("kid_depth").alias("swap_depth"),
        F.max("up_conv").alias("new_conv"), F.max("up_depth").alias("new_depth"))

    def added(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    def swapped(name: str, swap: str) -> Column:
        return F.col(name).bitwiseXOR(F.coalesce(swap, F.lit(0))).alias(name)

    return live.join(heard, _NODE, "left").select(
        *_NODE, F.coalesce("new_conv", "up_conv").alias("up_conv"), F.coalesce("new_depth", "up_depth").alias("up_depth"),
        added("leaves", "more_leaves"), added("saved", "more_saved"), added("kids", "more_kids"),
        swapped("kid_conv", "swap_conv"), swapped("kid_depth", "swap_depth"))


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``(conv_id, depth, leaves, saved)``: both columns of ``tree`` summed over the subtree of every node.

    ``tree`` has one row per node ``(conv_id, depth)`` with its parent ``(up_conv,
    up_depth)`` (null for the root), its own ``leaves`` and ``saved``, the number
    of its ``kids`` and the exclusive or of their ``kid_conv`` and ``kid_depth``,
    which names the child once a single one is left.
    """
    live, chained = tree, []
    raked = [(0, tree.limit(0).select(*_NODE, "leaves", "saved"))]
    none = F.lit(None).cast("long")
    while not live.isEmpty():
        leaf = F.col("kids") == 0
        leaves = live.where(leaf)
        raked.append((len(chained), leaves.select(*_NODE, "leaves", "saved")))
        live = _told(live.where(~leaf), leaves.where("up_conv IS NOT NULL").select(
            F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"), "leaves", "saved", F.lit(-1).alias("kids"),
            F.col("conv_id").alias("kid_conv"), F.col("depth").alias("kid_depth"), none.alias("up_conv"),
            none.alias("up_depth"))).checkpoint()

        own = _precedence("conv_id", "depth")
        link = (F.col("kids") == 1) & F.col("up_conv").isNotNull() & (own < _precedence("up_conv", "up_depth")) \
            & (own < _precedence("kid_conv", "kid_depth"))
        link = F.coalesce(link, F.lit(False))
        links = live.where(link)
        if links.isEmpty():
            continue
        chained.append(links.select(*_NODE, "leaves", "saved", "kid_conv", "kid_depth"))
        zero = F.lit(0).cast("long")
        to_parents = links.select(
            F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"), "leaves", "saved", F.lit(0).alias("kids"),
            F.col("conv_id").bitwiseXOR(F.col("kid_conv")).alias("kid_conv"),
            F.col("depth").bitwiseXOR(F.col("kid_depth")).alias("kid_depth"), none.alias("up_conv"), none.alias("up_depth"))
        to_children = links.select(
            F.col("kid_conv").alias("conv_id"), F.col("kid_depth").alias("depth"), zero.alias("leaves"), zero.alias("saved"),
            F.lit(0).alias("kids"), zero.alias("kid_conv"), zero.alias("kid_depth"), "up_conv", "up_depth")
        live = _told(live.where(~link), to_parents.unionByName(to_children)).checkpoint()

    # Undo the rounds from the last to the first: by then the child of a chained node has its total.
    known: list[DataFrame] = []
    for number in range(len(chained), -1, -1):
        if number < len(chained):
            below = functools.reduce(DataFrame.unionByName, known).select(
                F.col("conv_id").alias("kid_conv"), F.col("depth").alias("kid_depth"), F.col("leaves").alias("kid_leaves"),
                F.col("saved").alias("kid_saved"))
            known.append(chained[number].join(below, ["kid_conv", "kid_depth"]).select(
                *_NODE, (F.col("leaves") + F.col("kid_leaves")).alias("leaves"),
                (F.col("saved") + F.col("kid_saved")).alias("saved")).checkpoint())
        known += [leaves for after, leaves in raked if after == number]
    return functools.reduce(DataFrame.unionByName, known)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0 on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    names further ``conv_id`` that may have no turn at all. A node is named by its
    smallest conversation and its depth. Columns: ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` in its subtree, ``saved_tokens`` (characters of its subtree's
    turns that need not be read again) and ``ends_sha256`` of the conversations
    that end with it.

    Turns are ordered by ``turn``, null first; turns that share one are ordered by
    a hash of role and text, and repeated rows are turns of their own. A null role
    or text counts as empty, rows without a ``conv_id`` are left out, other columns
    are not read, and empty tables give no rows. Texts are hashed where they are
    read and never shuffled.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"),
                                                      F.col("turn").cast("long").alias("turn"), "role", "text")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in _PREFIX], none.alias("up_high"),
                                  none.alias("up_low"), F.lit(0).alias("chars"))
    rows = _with_prefixes(turns).unionByName(roots).checkpoint()

    nodes = rows.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("up_high").alias("up_high"),
        F.min("up_low").alias("up_low"), F.min("chars").alias("chars")).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"),
                           F.col("low").alias("up_low"), F.col("conv_id").alias("up_conv"))
    named = nodes.join(parents, ["depth", "up_high", "up_low"], "left").checkpoint()
    kids = named.where("up_conv IS NOT NULL").groupBy(F.col("up_conv").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count(F.lit(1)).alias("kids"), F.bit_xor("conv_id").alias("kid_conv"), F.bit_xor("depth").alias("kid_depth"))
    n_kids = F.coalesce("kids", zero)
    tree = named.join(kids, _NODE, "left").select(
        *_NODE, "up_conv", F.when(F.col("up_conv").isNotNull(), F.col("depth") - 1).alias("up_depth"),
        F.when(n_kids == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), n_kids.alias("kids"),
        F.coalesce("kid_conv", zero).alias("kid_conv"), F.coalesce("kid_depth", zero).alias("kid_depth"),
        "n_convs", "high", "low").checkpoint()
    totals = subtree_totals(tree.drop("n_convs", "high", "low"))

    last = rows.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("end")).select("conv_id", "end.*")
    return tree.select(*_NODE, "up_conv", "n_convs", "kids", "high", "low").join(totals, _NODE) \
        .join(_hashed_ids(last), _PREFIX, "left").select(
            *_NODE, F.col("up_conv").alias("parent_conv_id"), "n_convs", F.col("kids").alias("n_children"),
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
