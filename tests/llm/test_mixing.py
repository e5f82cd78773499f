import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trackpulse.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), share=1.5):
    """Fill sources by weight, step by step, each up to twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, rest = {}, share * sum(sizes.values()), set(names)
    while rest:
        total = sum(weight[s] for s in rest)
        over = {s for s in rest if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in rest}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        rest -= over
    return target


def check(given, result, share=1.5):
    sizes = defaultdict(int)
    for _, text, source in given:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken, largest = targets(sizes, share=share), defaultdict(int), defaultdict(int)
    source_of = {(str(d), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))): s for d, t, s in given}
    assert len(result) == len(given)
    for r in result:
        source = source_of[str(r.doc_id), r.size]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1e-6


def given(docs):
    return [(r.doc_id, r.text, r.source) for r in docs.select("doc_id", "text", "source").collect()]


def test_odd_rows(odd):
    check(given(odd), mix_sources(odd).collect())


def test_one_source_holds_most_rows(make, words):
    docs = make([(i, words(1 + i % 50), None, "big" if i % 10 < 8 else f"s{i % 7}") for i in range(2000)])
    result = mix_sources(docs).collect()
    check(given(docs), result)
    assert sorted(result) == sorted(mix_sources(docs.repartition(5)).collect())  # reruns agree
    assert sorted(result) != sorted(mix_sources(docs, seed=1).collect())


def test_longer_documents_are_not_favoured(make, words):
    docs = make([(i, words(10 if i % 2 else 40), None, "ab"[i % 4 // 2]) for i in range(4000)])
    result = mix_sources(docs).collect()
    for source_size in {r.source_size for r in result}:
        mean = {s: sum(r.copies for r in result if (r.size, r.source_size) == (s, source_size)) for s in (10, 40)}
        assert mean[10] == pytest.approx(mean[40], rel=0.1)


def test_documents_are_drawn_as_often_as_expected(make, words):
    vocabulary = {0: 2000, 1: 12, 2: 3}                     # the fewer different words, the less varied
    docs = make([(i, words(30, vocabulary[i % 3]), None, "abc"[i // 3 % 3]) for i in range(900)]).cache()
    copies, expected = defaultdict(list), {}
    for seed in range(12):
        result = mix_sources(docs, seed=seed).collect()
        check(given(docs), result)
        for r in result:
            copies[r.doc_id].append(r.copies)
            assert expected.setdefault(r.doc_id, r.expected) == r.expected
            assert math.floor(r.expected) <= r.copies <= math.ceil(r.expected)
    groups = defaultdict(list)
    for doc_id, drawn in copies.items():
        groups[expected[doc_id]] += drawn
    assert len(groups) > 6
    for chance, drawn in groups.items():
        error = math.sqrt(max(chance % 1 * (1 - chance % 1), 1e-9) / len(drawn))
        assert sum(drawn) / len(drawn) == pytest.approx(chance, abs=5 * error + 0.01)


def test_a_document_of_twice_the_value_is_expected_twice_as_often(make, words):
    docs = make([(i, words(20 if i % 2 else 10), None, "ab"[i // 2 % 2]) for i in range(400)])
    result = mix_sources(docs, share=0.5, value=lambda words: F.size(words) / 20).collect()
    check(given(docs), result, share=0.5)
    for target in {r.target for r in result}:
        low, high = ({r.expected for r in result if (r.size, r.target) == (size, target)} for size in (10, 20))
        assert len(low) == len(high) == 1 and high.pop() == pytest.approx(2 * low.pop())


def test_all_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").dropDuplicates(["doc_id"])
    check(given(docs), mix_sources(docs).collect())


def test_no_documents(odd):
    assert mix_sources(odd.limit(0)).collect() == []
