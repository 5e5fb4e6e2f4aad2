from __future__ import annotations

import hashlib
import random
import re

from fleetcast.llm import decontaminate
from fleetcast.llm.decontaminate import find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, question in items:
        asked = words(question)
        for i in range(max(1, len(asked) - window + 1) if asked else 0):
            passage = asked[i : i + window]
            for j in range(len(doc) - len(passage) + 1):
                if doc[j : j + len(passage)] == passage:
                    hit.update(range(j, j + len(passage)))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_hits_equal_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "\xa0", "7", "x-"]) + rng.choice([" ", "  ", "\n", "! "]) for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(90, "..."), (91, None), (None, "a b"), (92, ""), (10, "B é")]
    docs = [(i, text(rng.randint(0, 200)), 5) for i in range(60)] + [(7, None, None), (None, "", 1), (61, items[0][1], 1)]
    left = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    right = spark.createDataFrame(items, "item_id long, text string")
    usable = [x for x in items if x[0] is not None]
    for block_bytes in (10**6, 20):
        got = find_passages(left, right, window=4, block_bytes=block_bytes).collect()
        assert len(got) == len(docs)
        expected = sorted((repr(i), *brute_force(t, usable, 4)) for i, t, _ in docs)
        assert sorted((repr(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in got) == expected
        assert all(r.contaminated == (r.n_hit > 0) for r in got)
    texts = {i: t for i, t, _ in docs if i is not None and i != 7}
    for row in got:
        if row.doc_id in texts:
            spans = [words(texts[row.doc_id][s.start : s.end]) for s in row.spans]
            assert sum(map(len, spans)) == row.n_hit


def test_empty_benchmark_leaves_documents_clean(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_passages(docs, empty).collect()] == [(3, 0)]
    assert find_passages(docs.limit(0), empty).count() == 0


def test_items_of_all_blocks_are_found_in_one_pass_each(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))) for i in range(60)]
    docs = spark.createDataFrame([(i, f"a b {text} c {items[i - 1][1]}") for i, text in items] * 5, "doc_id long, text string")
    passes, scan = [], decontaminate._hits
    monkeypatch.setattr(decontaminate, "_hits", lambda rows, some, window: passes.append(some.count()) or scan(rows, some, window))
    size = sum(len(text) for _, text in items)
    got = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=size // 3 + 1).collect()
    assert len(passes) == 3 and sum(passes) == len(items) and max(passes) < len(items)
    assert len(got) == 300 and all((row.n_words, row.n_hit, row.n_items) == (63, 60, 2) for row in got)
