from __future__ import annotations

import numpy as np

from fleetcast.llm.near_vectors import near_duplicates
from tests.llm.test_near_text import roots_of


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1500, 32))
    noisy = lambda x, n, scale: x + rng.normal(size=(n, 32)) * scale
    pairs = noisy(base[:200], 200, 0.15)
    vectors = [*base, *pairs, *noisy(base[7], 1300, 0.1), *np.repeat(base[9:10], 30, axis=0)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(vectors) + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1)]
    recalls = []
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int").repartition(4)
    got = near_duplicates(table, report=lambda turn, recall: recalls.append(recall)).collect()
    assert len(got) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    last = len(rows) - 2  # the two short vectors point the same way
    edges = [*zip(*np.nonzero(near)), (last - 1, last)]
    expected = roots_of(range(last + 1), edges)
    counts = [*near.sum(axis=1), *[0] * 6, 1, 1]
    rows_by_id = {r.vec_id: r for r in got if r.vec_id is not None}
    right = np.mean([rows_by_id[i].n_links == counts[i] and rows_by_id[i].component_id == expected[i] for i in rows_by_id])
    assert right > 0.99 and recalls[-1] >= 0.98
    assert all(r.n_links <= counts[i] and r.kept == (r.component_id == i) for i, r in rows_by_id.items())
    assert near_duplicates(table.limit(0)).count() == 0


def test_dense_groups_near_each_other_are_one(spark):
    rng = np.random.default_rng(3)
    centres = np.eye(16)[0], np.eye(16)[0] * 0.97 + np.eye(16)[1] * (1 - 0.97**2) ** 0.5
    vectors = np.concatenate([centre + rng.normal(size=(50, 16)) * 0.002 for centre in centres])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit @ unit.T >= 0.95).all()
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in near_duplicates(table).collect()} == {(99, 0)}


def test_a_large_group_does_not_hide_missed_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(600, 32))
    vectors = [*base, *(base + rng.normal(size=base.shape) * 0.2), *(base[0] + rng.normal(size=(400, 32)) * 0.05)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [i for i in range(1, 600) if unit[i] @ unit[600 + i] >= 0.95]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = near_duplicates(table, neighbours=2, trees=1, audit_size=len(vectors)).where("n_links > 0").select("vec_id").collect()
    assert len({r.vec_id for r in got} & set(pairs)) > 0.95 * len(pairs) > 400
