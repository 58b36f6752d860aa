"""Blocked ordered operators against brute force, with blocks small enough to cross boundaries."""

import random

from ledgermatch.operators.ranking import dense_position, max_before


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ("hot", "a", "b"):
        n = 300 if g == "hot" else rnd.randint(1, 6)
        for i in range(n):
            order = rnd.randint(0, 40)                      # repeated order values on purpose
            value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
            rows.append((g, i, order, value))
    return rows


def test_max_before_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id int, o int, v int")
    for block in (1, 3, 4096):
        got = {(r.g, r.id): r.m for r in max_before(df, ["g"], "o", "v", "m", block_size=block).collect()}
        want = {}
        for g, i, o, _ in rows:
            earlier = [v for g2, _, o2, v in rows if g2 == g and o2 < o and v is not None]
            want[(g, i)] = max(earlier) if earlier else None
        assert got == want, block


def test_dense_position_matches_sort(spark):
    rows = [(g, i, o) for g, i, o, _ in _rows(11)]
    df = spark.createDataFrame(rows, "g string, id int, o int")
    got = {(r.g, r.id): r.position for r in dense_position(df, ["g"], ["o", "id"], num_partitions=5).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, (_, i, _) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1])), start=1):
            want[(g, i)] = pos
    assert got == want
