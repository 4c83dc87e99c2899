"""Shards against the plain heap over all groups.  Texts are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import pytest

from vitrine.llm import sharding


def heap_loads(weights: list[int], shards: int) -> list[int]:
    heap = [0] * shards
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(heap, heap[0] + weight)
    return sorted(heap)


def test_groups_of_one_weight_are_shared_out_as_by_the_heap():
    rng = random.Random(2)
    for _ in range(300):
        loads = [rng.randint(0, 90) for _ in range(rng.randint(1, 9))]
        weight, n = rng.randint(1, 30), rng.randint(1, 80)
        heap, want = [(load, i) for i, load in enumerate(loads)], [0] * len(loads)
        heapq.heapify(heap)
        for _ in range(n):
            load, i = heap[0]
            want[i] += 1
            heapq.heapreplace(heap, (load + weight, i))
        assert sharding.share_out(loads, weight, n) == want


@pytest.mark.parametrize("hot", [0, 1_000])
def test_shards_equal_the_heap_over_all_groups(spark, hot):
    rng = random.Random(4)
    texts = [rng.choice("abcdefgh") * rng.randint(0, 300) if i % 2 else f"{i:04}" for i in range(2_000)]
    texts += ["copy of one text é"] * hot + [None, "", "z" * 70_000]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int, shard int")
    rows = sharding.deal_shards(docs.repartition(6), 5).collect()
    sizes = [len((t or "").encode()) + 8 for t in texts]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(sizes))
    groups, homes, slots, loads = Counter(), defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        groups[text] += r["size"]
        homes[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(loads[i] for i in range(5)) == heap_loads(list(groups.values()), 5)


def test_shards_of_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    rows = sharding.deal_shards(docs, 3).collect()
    assert sorted(Counter(r["shard"] for r in rows).values()) == [1, 3]
    assert sharding.deal_shards(docs.limit(0)).count() == 0
