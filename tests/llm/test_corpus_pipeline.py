import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_rows(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        assert after.columns == columns
        assert after.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] >= counts[4] > 0 and counts[5] > 0


def test_every_stage_takes_an_empty_table(spark, data_dir):
    empty = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, empty, f"{data_dir}/sf0.001")
        assert left.columns == empty.columns and left.collect() == [], name


def test_run_keeps_whole_documents_of_the_input(spark, data_dir):
    documents = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    left = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert left and all(r == documents[r.doc_id] for r in left)
    texts = [documents[i].text.lower() for i in {r.doc_id for r in left}]
    assert len(texts) == len(set(texts))
