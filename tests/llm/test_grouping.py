"""Keys that occur again, against counting them."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from ratewise.llm.grouping import repeated_keys, whole_groups


def test_repeated_keys_all_stay(spark):
    draw = random.Random(3)
    rows = [(draw.choice([7, draw.randrange(3000)]), draw.randrange(4), i) for i in range(2000)]
    table = spark.createDataFrame(rows, "key long, second long, id long").repartition(5)
    times = Counter(key for key, _, _ in rows)
    found = [tuple(r) for r in repeated_keys(table, "id").collect()]
    assert len(found) == len(set(found)) and set(found) <= set(rows)
    assert {r for r in rows if times[r[0]] > 1} <= set(found)
    assert len(found) < len(rows)

    pairs = {r[:2] for r in rows}
    kinds = Counter(key for key, _ in pairs)
    found = {tuple(r) for r in repeated_keys(table, "id", once=True).collect()}
    assert {p for p in pairs if kinds[p[0]] > 1} <= found <= pairs
    assert repeated_keys(table.limit(0), "id").count() == 0


def test_groups_stay_whole():
    draw = random.Random(5)
    keys = sorted((draw.randrange(4), draw.randrange(3)) for _ in range(60))
    rows = pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys]) for i in (0, 1)], names=["a", "b"])
    for size in (1, 2, 7, 60):
        pieces = [rows.slice(i, size) for i in range(0, 60, size)]
        found = [[tuple(r.values()) for r in batch.to_pylist()]
                 for batch in whole_groups(iter([rows.slice(0, 0), *pieces]), 2)]
        assert sum(found, []) == keys
        assert all(one[-1] != two[0] for one, two in zip(found, found[1:]))
    assert list(whole_groups(iter([]), 2)) == []
