"""Shards against a running sum over the sorted documents."""

import random
import zlib

from shoplens.llm.sharding import contiguous_shards

SCHEMA = "doc_id long, text string, size string, shard string"


def _expected(rows, n_shards):
    keyed = sorted(((r[0] is not None, r[0] or 0), zlib.crc32((r[1] or "").encode()),
                    len((r[1] or "").encode()) + 8) for r in rows)
    total, done, slots, out = sum(k[2] for k in keyed), 0, {}, []
    for (has_id, doc_id), crc, size in keyed:
        shard = (2 * done + size) * n_shards // (2 * total)
        slots[shard] = slots.get(shard, -1) + 1
        out.append((doc_id if has_id else None, size, crc, shard, slots[shard]))
        done += size
    return out


def test_shards_equal_the_running_sum(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(10**6), "é" * rng.choice([0, 3, 50, 900]), "s", "t") for _ in range(400)]
    rows += [(5, None, "s", "t"), (None, "a", "s", "t"), (None, None, "s", "t")]
    rows += [(77, "again", "s", "t")] * 50
    found = contiguous_shards(spark.createDataFrame(rows, SCHEMA), 7).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows, 7)))


def test_fewer_documents_than_shards(spark):
    found = contiguous_shards(spark.createDataFrame([(1, "a", "", ""), (2, "b", "", "")], SCHEMA), 24)
    assert sorted((r.doc_id, r.shard, r.slot) for r in found.collect()) == [(1, 6, 0), (2, 18, 0)]
    assert contiguous_shards(spark.createDataFrame([], SCHEMA), 24).count() == 0
