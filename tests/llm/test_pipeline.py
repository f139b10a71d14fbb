import os

import corpus_pipeline
from skein.llm.corpus import stored


def test_stages_keep_the_columns_and_encode_what_is_left(spark, small_dir):
    docs = stored(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    encoded = corpus_pipeline.encode(spark, docs, small_dir)
    assert encoded.where("lossless").count() == before


def test_odd_tables(spark, odd_dir):
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.count() > 0 and result.where("not lossless").count() == 0


def test_no_documents(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        stored(spark, small_dir, name).limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
