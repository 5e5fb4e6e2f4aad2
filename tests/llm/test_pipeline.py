from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    # made-up rows: nothing, no text, no letters, a repeated row
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-2, "12 %", "en", "s", 4)], docs.schema)
    # columns named like those that the stages make, and a very long text
    odd = odd.union(spark.createDataFrame([(-3, "lorem qyx vim. " * 20_000, "en", "s", 1)], docs.schema))
    docs = docs.union(odd).union(docs.limit(1)).withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in ("ambiguous", "dropped_lines", "contaminated", "lang_pred", "kept")}
    )
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir).cache()
        sizes.append(out.count())
        if stage is not corpus_pipeline.encode_tokens:
            assert out.dtypes == docs.dtypes
            assert out.where("dropped_lines <> concat('dropped_lines', doc_id) OR contaminated <> concat('contaminated', doc_id)").isEmpty()
            assert stage(spark, docs.limit(0), small_dir).count() == 0
            docs = out
    assert sizes[1] == sizes[0] - 3
    assert docs.count() == docs.select("doc_id", "text").distinct().count()
    assert sizes[5] == sizes[4] and sizes[4] > 0.7 * sizes[0]
    assert corpus_pipeline.run(spark, small_dir).where("n_tokens > 0").count() > 0
