"""The whole pipeline over the small tables and the odd ones."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stages_keep_columns_and_take_effect(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = start = spark.read.parquet(f"{path}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "test")
        assert docs.dtypes == start.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    assert docs.select("doc_id", "text").distinct().count() == counts[4]
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert coded.count() == counts[4]
    assert docs.where("text like '%@%.example.com%'").isEmpty()
