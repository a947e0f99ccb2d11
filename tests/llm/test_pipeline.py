"""The pipeline's stages on small tables with odd rows."""

import os

import pytest

import corpus_pipeline
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stages_hand_on_documents(spark, scale):
    if not os.path.isdir(os.environ.get("TOKENIZER_DIR", "")):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    folder = tables(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = corpus_pipeline.materialize(docs, "stage")
        assert 0.5 * count < docs.count() <= count
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
