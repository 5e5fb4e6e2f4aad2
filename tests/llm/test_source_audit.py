from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetcast.llm.source_audit import audit_sources
from fleetcast.llm.transducer import build

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def test_transducer_numbers_terms_in_order_and_shares_endings():
    rng = random.Random(4)
    terms = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 7))) for _ in range(500)})
    made = build(terms)
    texts = terms + [b"abcabcabc", b"b" * 9, b"d"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    begins = ends - [len(text) for text in texts]
    found = made.follow(data, begins, ends, np.full(len(texts), made.start), np.zeros(len(texts), np.int64))
    assert found.tolist() == [*range(len(terms)), -1, -1, -1]
    # two branches with the same endings take no more states than one
    assert len(build([b"walked", b"walking"]).finals) == len(build([b"talked", b"talking", b"walked", b"walking"]).finals)
    assert len(build([]).arcs) == 0


def brute_force(rows, min_docs, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    used, count, lang_count = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        used[lang].update(set(terms))
        count[lang, source].update(terms)
        lang_count[lang].update(terms)
    out = []
    for (lang, source), mine in count.items():
        kept = sorted(term for term, docs in used[lang].items() if docs >= min_docs)

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        p, usual = shares(mine), shares(lang_count[lang])
        pairs = []
        for lang2, other in count:
            if lang2 == lang and other != source:
                q = shares(count[lang2, other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()))
        words = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept if mine[t] and p[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["Le", "la", "été", "Ärger", "x", "語", "don't", "a-b", "ZOO", "12", "é" * 40]
    rows = [
        (rng.choice(["en", "fr", "fra", "", None]), rng.choice(["a", "b", "ü", None]), " ".join(rng.choices(words, range(1, 12), k=rng.randint(0, 30))))
        for _ in range(150)
    ]
    # a language without kept terms, null and empty texts, a repeated row
    rows += [("de", "a", "einmal"), ("de", "b", None), ("de", "c", ""), rows[0], ("en", "quiet", None)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, ordinal int").repartition(3)
    for slice_bytes in (10**7, 40):
        got = audit_sources(docs, min_docs=4, top=3, slice_bytes=slice_bytes).collect()
        assert sorted(tuple(row) for row in got) == brute_force(rows, 4, 3)
    assert audit_sources(docs.limit(0)).count() == 0
