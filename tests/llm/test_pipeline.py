import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count() and len(corpus_pipeline.STAGES) == 5
