from __future__ import annotations

import os

import numpy as np

from fleetcast.llm.language_id import codewords, identify, train
from fleetcast.llm.jobs import identify_languages


def test_codewords_differ_in_many_bits():
    for classes in (2, 3, 4, 6, 9, 40):
        code = codewords(classes)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_held_out_accuracy(spark, medium_dir):
    truth = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang")
    rows = identify_languages(spark, medium_dir).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_odd_rows(spark):
    # two invented languages
    rows = [(i, "wala bolu kima " * 5 if i % 2 else "zrt krx vpf " * 5, "aa" if i % 2 else "bb", "s") for i in range(40)]
    rows += [(50, None, "aa", "s"), (51, "", None, None), (52, "12 ½ !?", "bb", "s"), (None, "wala kima", None, "s"), (1, "krx " * 9000, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = [(r.doc_id, r.lang_pred) for r in identify(docs, train(docs)).collect()]
    assert len(got) == len(rows)
    assert {(50, "und"), (51, "und"), (52, "und"), (None, "aa"), (1, "bb"), (1, "aa"), (2, "bb")} <= set(got)
    nothing = train(docs.where("lang is null"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), nothing).count() == 0
