import corpus_pipeline


def test_stages_keep_columns_and_most_good_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    now, left = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, tables_dir).checkpoint()
        assert now.schema == docs.schema, name
        left.append(now.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.6 * left[0]
    kept = {r.doc_id for r in now.collect()}
    good = [d in kept for d, q in labels.items() if q]
    assert sum(good) / len(good) > 0.75


def test_run(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.count() > 0 and "mix_epoch" in got.columns
