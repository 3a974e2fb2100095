import os

import corpus_pipeline
from tests.llm.helpers import words


def test_stages_keep_columns_and_clean_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
        assert 0.5 * before < after.count() <= before
    assert set(corpus_pipeline.run(spark, base).columns) == {"doc_id", "position", "ids"}


def test_encoding_keeps_the_order_of_the_mix(spark, workdir):
    rows = [((i * 7) % 60, " ".join(words(i, 1 + i * i))) for i in range(60)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string").write.parquet(
        f"{workdir}/mix")
    got = corpus_pipeline.encode(spark, spark.read.parquet(f"{workdir}/mix"), "").collect()
    assert [(r["doc_id"], r["position"]) for r in got] == [(doc, i) for i, (doc, _) in enumerate(rows)]
