import pytest

import corpus_pipeline
from trackpulse.llm.line_copies import line_key

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_on_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        kept[name] = after.collect()
        docs = after
    good = {r.doc_id for r in kept["quality classifier"]}
    assert sum((i in good) == bool(q) for i, q in labels.items()) / len(labels) > 0.97
    assert len(kept["line dedup"]) == len(good)
    lines = [k for r in kept["line dedup"] for k in {line_key(x.encode()) for x in r.text.split("\n")} if k]
    assert max(map(lines.count, set(lines[:500]))) <= 2
    assert 0.5 < len(kept["near copies"]) / len(good) < 1
    words = [sum(len(r.text.split()) for r in kept[name]) for name in ("near copies", "source mix")]
    assert words[1] / words[0] == pytest.approx(1.5, rel=0.15)


def test_odd_rows_pass_every_stage(spark, odd, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, odd.limit(0)):
            result = stage(spark, docs, f"{data_dir}/sf0.001")
            assert result.columns[:len(docs.columns)] == docs.columns
            assert len(result.collect()) <= 2 * docs.count()


def test_columns_of_their_own_stay(spark, odd, data_dir):
    """Documents may have columns named like those that stages add."""
    own = ["hash", "text_hash", "copies", "n_dropped", "n_lines", "kept", "component_id", "row", "document", "source_size"]
    docs = odd.filter("doc_id is not null").drop("row")
    for i, name in enumerate(own):
        docs = docs.withColumn(name, docs.doc_id * 100 + i)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, f"{data_dir}/sf0.001")
        assert result.columns[:len(docs.columns)] == docs.columns
        for r in result.collect():
            assert [r[c] for c in own] == [r.doc_id * 100 + i for i in range(len(own))], name


def test_without_usable_labels_all_documents_are_kept(spark, odd, tmp_path):
    spark.createDataFrame([(1000, 1), (1001, 0), (4, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert STAGES["quality classifier"](spark, odd, str(tmp_path)).count() == odd.count()


def test_repeated_rows_leave_one_near_copy(spark, make):
    docs = make([(3, "one two three"), (3, "one two three"), (3, "other words"), (None, "one two three"), (4, "One two three")])
    result = STAGES["near copies"](spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in result) == [(3, "one two three"), (3, "other words")]


def test_run_returns_encoded_documents(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert result and all(r.round_trip and len(r.pieces) > 0 for r in result if r.text)
