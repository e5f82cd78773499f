import hashlib

import pytest
from pyspark.sql import functions as F

from trackpulse.llm.phrase_prints import Minima, by_descending_id, fingerprint_edits, likeness, parse


def edits(given):
    ordered = sorted(given, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    for i, (doc_id, text) in enumerate(ordered):
        text, following = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        yield doc_id, text, text[:len(text) - half] + following[:half], following


@pytest.mark.parametrize("ranges", [None, 1, 6, 40])
def test_edits_and_likeness(odd, ranges):
    given = [(r.doc_id, r.text) for r in odd.collect()]
    minima = Minima()
    prints = {t: minima.of(t, parse(t, set())[0]) for row in edits(given) for t in row[1:]}
    want = sorted((str(d), len(t), hashlib.sha256(e.encode()).hexdigest(), prints[t].tobytes().hex(),
                   prints[e].tobytes().hex(), likeness(prints[t], prints[e]), likeness(prints[t], prints[n]))
                  for d, t, e, n in edits(given))
    assert sorted((str(r[0]), *r[1:]) for r in fingerprint_edits(odd, ranges=ranges).collect()) == want


def test_many_rows_without_an_id_are_dealt_to_several_ranges(make):
    given = [(None, f"{i:03} made-up") for i in range(200)] + [(i, f"own {i}") for i in range(20)]
    parts = by_descending_id(make(given), 10).select("doc_id", "text", F.spark_partition_id().alias("part")).collect()
    assert len({r.part for r in parts if r.doc_id is None}) > 4
    rows = sorted(fingerprint_edits(make(given), ranges=10).select("doc_id", "edited_sha256").collect(), key=str)
    assert rows == sorted(((d, hashlib.sha256(e.encode()).hexdigest()) for d, _, e, _ in edits(given)),
                          key=lambda r: f"Row(doc_id={r[0]}, edited_sha256='{r[1]}')")


def phrases(text):
    ends = parse(text, set())[0]
    return {text[a:b] for a, b in zip([0, *ends], ends)}


def test_likeness_is_about_the_share_of_common_phrases(words):
    minima, first = Minima(1024), words(400)
    for kept in (0, 100, 300, 390, 400):
        other = " ".join(first.split()[:kept]) + " " + words(400 - kept)
        a, b = phrases(first), phrases(other)
        got = likeness(*(minima.of(t, parse(t, set())[0]) for t in (first, other)))
        assert got == pytest.approx(len(a & b) / len(a | b), abs=0.06)


def test_phrases_are_the_shortest_new_strings():
    assert parse("aaaaaa", set()) == ([1, 3, 6], 6)
    assert parse("abababab", set()) == ([1, 2, 4, 7], 7)
    seen = set()
    ends, start = parse("the cat and the hat ", seen)
    whole = parse("the cat and the hat and the cat", set())
    more = parse("the cat and the hat and the cat", seen, start)
    assert (ends + more[0], more[1]) == whole


def test_one_document_follows_itself_and_none_gives_none(make):
    row = fingerprint_edits(make([(1, "abcd")])).first()
    assert (row.edited_sha256, row.near_next) == (hashlib.sha256(b"abab").hexdigest(), 1.0)
    assert fingerprint_edits(make([(1, "a")]).limit(0)).collect() == []
