import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_documents, no_documents, sf0001):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf0001)
            assert kept.columns == docs.columns
            docs = spark.createDataFrame(kept.collect(), kept.schema)
        assert "sequence_id" in corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).columns


def test_pipeline_runs_over_a_folder(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.count() > 0
