import hashlib
from collections import defaultdict

from trackpulse.llm.exact_copies import exact_copies, find_copies


def check(given, result):
    groups = defaultdict(list)
    for doc_id, text in given:
        groups[text or ""].append(doc_id)
    assert len(result) == len(given)
    for text, ids in groups.items():
        sha = hashlib.sha256(text.encode()).hexdigest()
        got = [r for r in result if r.text_sha256 == sha]
        keep = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, (r.doc_id for r in got))) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in got} == {(keep, len(ids))}
        assert [r.doc_id for r in got if r.kept] == [keep]


def test_copies_of_odd_rows(odd):
    check([(r.doc_id, r.text) for r in odd.collect()], find_copies(odd).collect())


def test_long_texts_that_share_blocks(make):
    """Same blocks in another order, or with one more at the end, are other texts."""
    a, b, c = "a" * 8192, "b" * 8192, "é" * 4096
    texts = [a + b + c, a + b + c, a + c + b, a + b, b + a, a + b + c + a, a + b + c + a, a * 5, a * 6, a * 5]
    given = list(enumerate(texts))
    check(given, find_copies(make(given)).collect())


def test_all_documents(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
        check([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
              exact_copies(spark, f"{data_dir}/{folder}").collect())


def test_no_documents(odd):
    assert find_copies(odd.limit(0)).collect() == []
