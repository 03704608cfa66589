"""The corpus pipeline, and rows whose ids are missing or repeated. All texts are made up."""

import pytest

import corpus_pipeline
from sensorlake.llm import mixing, near_duplicates, repeated_passages, toxicity

ONE, OTHER, THIRD = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, ONE, None), (None, THIRD, "s"), (None, THIRD, "s"), (None, None, "s"), (1, ONE, "s"), (1, ONE, "s"),
            (2, "", "t"), (3, OTHER + " end", "t"), (4, OTHER, None), (5, None, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string")
            .selectExpr("*", "'en' as lang", "length(text) as n_chars"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, None), (None, 1, 1), (9, 0, 1)],
                                 "doc_id long, quality int, toxic int")


def test_missing_and_repeated_ids(odd, labels):
    groups = near_duplicates.find_near_duplicates(odd).collect()
    assert sorted(r.component_id for r in groups if r.component_id) == [1, 1, 1, 2, 3, 3, 5]
    assert toxicity.score_toxicity(odd, labels).where("held_out is not null").count() == 10
    kept = repeated_passages.remove_repeats(odd).collect()
    assert sorted((r.doc_id or 0, r.n_words - r.n_removed) for r in kept) == [
        (0, 0), (0, 0), (0, 60), (0, 60), (1, 60), (1, 60), (2, 0), (3, 61), (4, 0), (5, 0)]
    planned, mix = mixing.mix_documents(odd)
    assert planned.count() == 6
    assert all(r.n <= 2 * 61 for r in mix.groupBy("doc_id").agg({"words": "sum"}).toDF("doc_id", "n").collect())


def test_stages_keep_what_they_should(spark, odd, labels, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 0, 0, 0, 1, 1, 2, 3, 5]
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} <= {1, 3} and encoded.where("not restored").isEmpty()


def test_columns_with_clashing_names_change_nothing(spark, odd, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    extra = ["slot", "_slot", "row", "spans", "score", "component_id", "size", "words", "begin"]
    plain = odd.where("doc_id in (1, 3)")
    docs = plain.selectExpr("*", *[f"doc_id * 10 as `{c}`" for c in extra])
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept, expected = stage(spark, docs, str(tmp_path)), stage(spark, plain, str(tmp_path)).collect()
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert expected and [tuple(r)[:len(plain.columns)] for r in rows] == [tuple(r) for r in expected], name
        assert all(r[c] == r.doc_id * 10 for r in rows for c in extra)


def test_toxic_documents_go_from_the_limit_of_the_score(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(1, 0.29), (2, 0.3), (3, 0.45), (4, 0.5)], "doc_id long, score double")
    docs.write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, labels: docs)
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_no_documents(spark, odd, labels, tmp_path):
    odd.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
