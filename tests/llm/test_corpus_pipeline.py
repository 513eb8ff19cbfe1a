import os

import corpus_pipeline
from tallyspark.llm import scratch


def test_pipeline_packs_what_its_stages_keep(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = spark.read.parquet(f"{base}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == before.columns
        kept.append(docs.count())
    assert before.count() > kept[0] >= kept[1] >= kept[2] > 0
    ids = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert ids <= {r.doc_id for r in before.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
    assert max(r.n for r in pieces.groupBy("sequence_id").agg({"length": "sum"}).toDF("s", "n").collect()) <= 4096


def test_intermediate_tables_go_once_the_result_is_written(spark):
    made = []

    def build():
        made.append(scratch.written(spark.range(10), "first"))
        made.append(scratch.written(made[0].where("id > 3"), "second"))
        return made[1].where("id > 6")

    result = scratch.settled(build, "result")
    assert sorted(r.id for r in result.collect()) == [7, 8, 9]
    assert not any(os.path.exists(t.scratch_path) for t in made)
