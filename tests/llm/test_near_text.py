from __future__ import annotations

import random
import re

import pytest

from fleetcast.llm.components import connected_components
from fleetcast.llm.near_text import near_duplicates
from fleetcast.llm.shingles import shingle_set


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def roots_of(nodes, edges):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_of_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(400, 440)]
    nodes = {x for edge in edges for x in edge}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in roots_of(nodes, edges).items() if n != r}


def test_shingle_sets_have_the_size_of_plain_ones():
    for text in (None, "", " \n", "One", "one TWO", "a b c a b c a b", "é\xa0é x y É z\x1cq \x0b a", "x " * 5000):
        assert len(shingle_set(text, 3)) == len(shingles(text, 3))
    assert (shingle_set("The cat SAT\ton", 3) == shingle_set("the\n\ncat sat on", 3)).all()


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(30, 300))]
        texts += [edited(rng, base, rng.randint(0, 1 + len(base) // 40)) for _ in range(6)]
    # one original with many edited copies that resemble it more than each other
    hub = [f"h{i}" for i in range(400)]
    texts += [edited(rng, hub, 9 if words == 3 else 7) for _ in range(120)] + [" ".join(hub)]
    texts += ["", "", "  ", None, None, "same three words", "Same three WORDS", "x", "x", "long " * 20000, "long " * 20000]
    rows = [(i, text, "r") for i, text in enumerate(texts)] + [(5, texts[5], "r"), (None, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string").repartition(4)
    sets = [shingles(text, words) for text in texts]
    edges = [
        (i, j)
        for i, one in enumerate(sets) for j, two in enumerate(sets[:i])
        if one and 100 * len(one & two) >= percent * len(one | two)
    ]
    expected = roots_of(range(len(texts)), edges)
    got = near_duplicates(docs, words, percent).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
            assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicates(docs.limit(0), words, percent).count() == 0


def test_copies_of_edited_copies_are_found_in_a_crowd(spark):
    rng = random.Random(4)
    hub = [f"h{i}" for i in range(300)]
    copies = [edited(rng, hub, 6).split() for _ in range(200)]
    # made-up texts close to one edited copy each, and to nothing else
    texts = [" ".join(hub), *map(" ".join, copies), *(edited(rng, copy, 7) for copy in copies[:60])]
    far = [text for text in texts[201:] if 100 * len(shingles(text, 3) & shingles(texts[0], 3)) < 85 * len(shingles(text, 3) | shingles(texts[0], 3))]
    assert len(far) > 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.component_id for row in near_duplicates(docs, 3, 85).collect()} == {0}
