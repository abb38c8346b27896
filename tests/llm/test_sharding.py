import zlib

import pytest

from ledgerlake.llm.sharding import Shard, even_cluster, shard_documents, with_place

TEXTS = [None, "", "abc", "żółć 😀", "long " * 5000]


def _documents(spark, count=4000):
    rows = [(n, TEXTS[n % 5], "shard", 7) for n in range(count)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, region int")


def _places(spark, cluster, count=4000):
    keys = spark.range(count).withColumnRenamed("id", "key")
    return {r["key"]: (r.place.region, r.place.rack, r.place.shard) for r in with_place(keys, "key", cluster).collect()}


def test_sizes_checksums_and_slots(spark):
    rows = shard_documents(_documents(spark), even_cluster(), even_cluster(added=1)).collect()
    assert len(rows) == 4000
    slots = {}
    for r in rows:
        text = (TEXTS[r.doc_id % 5] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.shard // 4 == r.rack and r.rack // 2 == r.region
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = {r.grown_shard for r in rows if r.grown_shard != r.shard}
    assert moved == {40}


def test_shards_fill_by_weight(spark):
    cluster = [Shard(0, 0, 0, 1.0), Shard(0, 0, 1, 3.0), Shard(0, 1, 2, 2.0), Shard(1, 2, 3, 2.0), Shard(1, 2, 4, 0.0)]
    counts = {}
    for *_, shard in _places(spark, cluster, 20_000).values():
        counts[shard] = counts.get(shard, 0) + 1
    assert set(counts) == {0, 1, 2, 3}
    for shard, share in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 4), (3, 1 / 4)):
        assert abs(counts[shard] / 20_000 - share) < 0.015


def test_a_heavier_shard_moves_keys_only_into_its_subtrees(spark):
    before = even_cluster(16)
    after = [s._replace(weight=2.0) if s.shard == 5 else s for s in before]
    old, new = _places(spark, before), _places(spark, after)
    region, rack, shard = before[5][:3]
    moved = [(old[k], new[k]) for k in old if old[k] != new[k]]
    assert moved
    for was, now in moved:
        # Whoever changes region enters the heavier one, and so on down the tree.
        assert now[0] == region
        if was[0] == region:
            assert now[1] == rack
            if was[1] == rack:
                assert now[2] == shard


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    found = shard_documents(rows, even_cluster()).collect()
    assert len(found) == 4 and all(r.grown_shard is None for r in found)
    assert len({r.shard for r in found if r.doc_id == 3}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert shard_documents(rows.limit(0), even_cluster()).count() == 0
    with pytest.raises(ValueError):
        with_place(rows, "doc_id", [Shard(0, 0, 0, 0.0)])
