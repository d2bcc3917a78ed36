"""The corpus pipeline over small tables with odd rows."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= rows
            rows = docs.count()
    assert docs.select("doc_id").distinct().count() == rows


def test_no_documents_give_no_batches(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
    assert docs.count() == 0


def test_one_row_of_repeated_documents_stays(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, "another text"), (3, "a third one"), (4, ""), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    left = [r["text"] for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert sorted(t or "" for t in left if not t or not t.startswith("word")) == ["", "", "a third one", "another text"] and len(left) == 5
