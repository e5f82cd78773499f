import random
import zlib

import pytest

from trackpulse.llm.quality import document_quality, learn_quality, score_quality


def test_unseen_labels_are_predicted(spark, data_dir):
    result = {r.doc_id: r for r in document_quality(spark, f"{data_dir}/sf0.1").collect()}
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()
    unseen = [(result[r.doc_id], r.quality) for r in labels if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(unseen) > 500 and all(r.held_out for r, _ in unseen)
    assert sum(r.predicted == q for r, q in unseen) / len(unseen) > 0.97
    assert all(r.predicted == (r.score >= 0.7) for r in result.values())


def test_odd_rows_and_labels(spark, odd):
    labels = spark.createDataFrame([(7, 1), (7, 1), (4, 0), (4, 1), (5, None), (None, 1), (99, 0), (11, 5)],
                                   "doc_id long, quality int")
    result = score_quality(odd, labels).collect()
    assert len(result) == odd.count() and all(0 <= r.score <= 1 for r in result)
    assert len({r.score for r in result if r.doc_id in (9, 2, 6)}) == 1  # texts without words


def test_without_labels_nothing_is_learned(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(odd, none).collect()} == {0.5}
    assert score_quality(odd.limit(0), none).collect() == []


def test_labels_kept_from_training_have_no_effect(spark, make, words):
    docs = make([(i, words(30)) for i in range(200)])
    labels = [(i, int(i % 2)) for i in range(200)]
    other = [(i, 1 - q if zlib.crc32(str(i).encode()) % 4 == 2 else q) for i, q in labels]
    scores = [dict((r.doc_id, r.score) for r in score_quality(docs, spark.createDataFrame(
        x, "doc_id long, quality int")).collect()) for x in (labels, other)]
    assert scores[0] == pytest.approx(scores[1])


def test_all_of_a_text_without_white_space_counts(spark, make):
    """Made-up texts of one word each, which differ by quality in the middle only."""
    rng = random.Random(3)
    docs = make([(i, "x" * 40 + "".join(rng.choices(["ka", "mi", "to"] if i % 2 else ["ru", "se", "no"], k=60)) + "x" * 40)
                 for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    unseen = [r for r in score_quality(docs, labels).collect() if r.held_out]
    assert len(unseen) > 50 and all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in unseen)


def test_labels_of_absent_documents_take_no_place_in_the_sample(spark, odd):
    labels = spark.createDataFrame([(4, 1), (11, 0), *((i, i % 2) for i in range(1000, 1200))],
                                   "doc_id long, quality int")
    assert learn_quality(odd, labels, most_labelled=2) is not None
    assert learn_quality(odd, labels.filter("doc_id >= 1000")) is None
