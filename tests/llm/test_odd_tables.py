"""Every filtering operator keeps a table's own columns, whatever their names, and accepts empty tables."""

import pytest

from feedline.llm import decontaminate, line_templates, mixing, near_duplicates, quality

CLASHING = ["score", "held_out", "predicted", "dropped_key", "dropped_lines", "dropped_line_count", "found_key", "mix_cut", "mix_tokens", "mix_level_0", "mix_order", "given_0"]
ADDED = {"dropped_line_count", "mix_tokens", "mix_epoch"}


@pytest.fixture(scope="module")
def docs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(80)
    return docs.unionByName(docs.limit(9)).selectExpr("*", *(f"'own' AS {c}" for c in CLASHING)).checkpoint()


@pytest.fixture(scope="module")
def operators(spark, data_root):
    labels, benchmark = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("labels", "benchmark"))
    return {
        "quality": lambda docs: quality.keep_good(docs, labels),
        "lines": line_templates.drop_recurring_lines,
        "copies": near_duplicates.keep_one_of_each,
        "benchmark": lambda docs: decontaminate.decontaminate(docs, benchmark),
        "mixing": mixing.mix_corpus,
    }


@pytest.mark.parametrize("name", ["quality", "lines", "copies", "benchmark", "mixing"])
def test_columns_with_clashing_names(docs, operators, name):
    got = operators[name](docs)
    assert len(set(got.columns)) == len(got.columns) and set(docs.columns) <= set(got.columns)
    rows = got.collect()
    assert rows and all(r[c] == "own" for r in rows for c in CLASHING if c not in ADDED)
    assert operators[name](docs.limit(0)).count() == 0


def test_repeated_rows_are_learned_from_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fit", lambda good, web, prior: sizes.append((len(good), len(web))))
    docs = spark.createDataFrame([(i % 7, f"some text {i % 7}") for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(7)], "doc_id long, quality int")
    quality.score_quality(docs, labels)
    assert all(good <= 7 and web <= 7 for good, web in sizes) and sizes
