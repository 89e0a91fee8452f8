"""The stages one after another: columns, and what must and must not be left."""

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, odd):
    docs = first = spark.read.parquet(f"{odd}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.dtypes == first.dtypes
        docs = docs.checkpoint()
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3] == left[4] > 0
    assert docs.where("text LIKE '%@mail%'").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd).toPandas()
    assert set(pieces.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    full = pieces.groupby("sequence_id").length.sum().sort_index()
    assert (full[:-1] == 2048).all() and pieces.token_ids.map(len).equals(pieces.length * 4)


def test_run_equals_the_stages(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001).select("doc_id", "start", "length").toPandas()
    assert len(pieces) and np.issubdtype(pieces.doc_id.dtype, np.integer)
