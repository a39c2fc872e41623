"""The corpus pipeline's stages on odd and on empty tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [1000, 0])
def test_stages_keep_the_columns(spark, odd, tmp_path, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(rows)
    names = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.columns == names
        stage(spark, docs, odd).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert (docs.count() > 0) == (rows > 0) and "ids" in docs.columns
