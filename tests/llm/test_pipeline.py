import corpus_pipeline
from tests.conftest import sf_dir


def test_stages_keep_clean_documents_and_their_columns(spark):
    base = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    good, single, clean, _ = sizes[1:]
    assert sizes[0] * 0.7 < good < sizes[0] and good * 0.7 < single < good and single * 0.9 < clean <= single
    tokens = corpus_pipeline.to_tokens(spark, docs, base)
    assert tokens.count() == sizes[-1]


def test_odd_tables_pass_through(spark):
    from tests.conftest import data_root

    assert corpus_pipeline.run(spark, f"{data_root()}/odd").count() > 0
