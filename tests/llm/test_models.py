import os

import pytest
from pyspark.sql import functions as F

from feedline.llm import language, quality


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = language.document_languages(spark, tables).join(docs.select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out").collect()
    assert got.count() == docs.count()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    rows = [(i, w * 20, lang, "x") for i in range(12) for w, lang in (("the and of ", "en"), ("der und die ", "de"))]
    rows += [(50, None, "en", "x"), (51, "", None, "x"), (52, "12 3!", "de", "x"), (None, "und der", None, "x"), (53, "THE OF\n" * 99999, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify(docs).collect()}
    assert {got[i].lang_pred for i in (50, 51, 52)} == {"und"} and got[50].score == 0
    assert (got[None].lang_pred, got[53].lang_pred) == ("de", "en")
    assert language.identify(docs.limit(0)).count() == 0
    assert language.identify(docs.withColumn("lang", F.lit(None).cast("string"))).select("lang_pred").distinct().count() == 1


def test_quality_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality.document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (None, "fine words here", 2), (3, "### " * 99999, 2)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(3, 0), (9, 1), (None, None)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert quality.keep_good(docs, labels).columns == docs.columns
