from __future__ import annotations

import random

import numpy as np

from fleetcast.llm import repeated_text
from fleetcast.llm.repeated_text import parse, remove_repeated_passages


def brute_force(rows, length):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1) if doc is not None else ():
            passage = data[at : at + length]
            first[passage] = min(doc, first.get(passage, doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1) if doc is not None else ():
            if first[data[at : at + length]] < doc:
                gone[at : at + length] = [True] * length
        spans, kept = [], bytes(byte for byte, cut in zip(data, gone) if not cut)
        for at, cut in enumerate(gone):
            if cut and (at == 0 or not gone[at - 1]):
                spans.append([at, at])
            if cut:
                spans[-1][1] = at + 1
        out.append((doc, len(data), spans, kept))
    return sorted(out, key=repr)


def test_cuts_equal_brute_force(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["the ", "of ", "été ", "and so ", "x", "語", "\n", "walk", "ing "])
    passages = ["".join(word() for _ in range(rng.randint(8, 40))) for _ in range(12)]
    rows = []
    for doc in range(120):
        text = "".join(rng.choice([word() * rng.randint(1, 4), word(), word(), rng.choice(passages)]) for _ in range(rng.randint(0, 25)))
        rows.append((doc, text))
    # nothing, one byte short, exactly long enough, one letter only, equal ids, equal rows, no id
    rows += [(130, None), (131, ""), (132, "z" * 49), (133, "z" * 50), (134, "z" * 300), (134, "y" + "z" * 70), rows[5], (60, rows[90][1]), (None, rows[3][1])]
    # a notice in many documents, each time between other words
    rows += [(200 + i, f"{rng.random()} {passages[0] * 3} {rng.random()}") for i in range(60)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, item string").repartition(5)
    for length in (50, 12):
        got = remove_repeated_passages(docs, length).collect()
        assert sorted(((r.doc_id, r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in got), key=repr) == brute_force(rows, length)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_huge_texts_are_parsed_in_pieces(monkeypatch):
    text = bytes(random.Random(8).choices(b"abc ", k=1000))
    passages, starts, triggers, _ = parse(text, 50)
    monkeypatch.setattr(repeated_text, "_PIECE_BYTES", 300)
    pieces = parse(text, 50)
    assert (pieces[0] == passages).all()
    assert set(pieces[1]) == set(starts) | {300, 600, 900}
    assert set(pieces[2]) == set(triggers) and np.all(np.diff(pieces[1]) > 0)
