"""The bucketed neighbour search equals a whole-group sort, also with one dominant group."""

import random

from pyspark.sql import functions as F

from lightpath.operators.ordering import with_neighbours


def test_neighbours_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in range(200):
        group = 0 if key < 120 else rng.randrange(1, 6)   # group 0 holds most rows
        rows.append((group, rng.randrange(0, 50_000), key))
    df = spark.createDataFrame(rows, "g int, t int, k int")
    got = with_neighbours(df, ["g"], ["t", "k"], F.floor(F.col("t") / 1000), rank=True).collect()
    by_group = {}
    for g, t, k in rows:
        by_group.setdefault(g, []).append((t, k))
    expected = {}
    for g, items in by_group.items():
        items.sort()
        for i, (t, k) in enumerate(items):
            prev = items[i - 1] if i > 0 else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            expected[k] = (prev, nxt, i + 1)
    for r in got:
        prev = (r.prev.t, r.prev.k) if r.prev else None
        nxt = (r.next.t, r.next.k) if r.next else None
        assert (prev, nxt, r.rank) == expected[r.k]
    assert len(got) == len(rows)
