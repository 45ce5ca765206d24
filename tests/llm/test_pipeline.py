import corpus_pipeline
from cardmart.llm.jobs import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, data_dirs):
    """Every stage over small tables, odd rows among them; what none rejects reaches the last stage."""
    for name in ("sf0.001", "odd"):
        if name not in data_dirs:
            continue
        documents = read_table(spark, data_dirs[name], "documents")
        columns, before = documents.columns, documents.count()
        for stage, work in corpus_pipeline.STAGES[:-1]:
            documents = work(spark, documents, data_dirs[name]).checkpoint()
            assert documents.columns == columns
        kept = documents.count()
        assert before / 2 < kept < before
        packed = corpus_pipeline.STAGES[-1][1](spark, documents, data_dirs[name])
        assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_run_stores_every_stage(spark, data_dirs):
    assert corpus_pipeline.run(spark, data_dirs["sf0.001"]).count() > 0


def test_columns_named_like_a_result_pass_through(spark, data_dirs):
    documents = read_table(spark, data_dirs["sf0.001"], "documents").selectExpr("*", "'mine' score", "doc_id toxic")
    for _, work in corpus_pipeline.STAGES[:-1]:
        documents = work(spark, documents, data_dirs["sf0.001"]).checkpoint()
    assert documents.where("score = 'mine' and toxic = doc_id").count() == documents.count() > 0
