from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from fleetcast.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for wanted, others, draws in ((7, 5, 6), (50, 950, 100), (3, 0, 2), (0, 9, 4)):
        got = [hypergeometric(rng, wanted, others, draws) for _ in range(4000)]
        assert min(got) >= max(0, draws - others) and max(got) <= min(wanted, draws)
        assert abs(np.mean(got) - draws * wanted / (wanted + others)) < 0.15


def test_matrix_has_the_given_sums():
    matrix = np.array(communication_matrix([10, 0, 333, 57], 16, 3))
    assert matrix.sum(axis=1).tolist() == [10, 0, 333, 57]
    assert set(matrix.sum(axis=0)) == {25}


def test_shards_are_even_gapless_and_whole(spark):
    rows = [(i % 90, "é" * (i % 7), i) for i in range(500)] + [(None, None, 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(5)
    got = shuffle_into_shards(docs).collect()
    expected = Counter((i, 2 * len(t or "") + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    slots: dict[int, list[int]] = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {31, 32}
    assert shuffle_into_shards(docs.limit(0)).count() == 0
