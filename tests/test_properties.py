"""Properties of the column expressions against plain-Python versions of the
same rules, on generated text (quotes, emoji, accents, odd punctuation)."""

import datetime as dt
import json
import re as std_re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackpulse.functions import links, records, text, times

ALPHABET = st.sampled_from(list("ab comtrackspotify./?#_-:ÉéCOM🎧 ク\"\\\n\t1"))
WORDS = st.text(alphabet=ALPHABET, min_size=0, max_size=40)
SETTINGS = settings(max_examples=60, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_tokens(texts):
    hay = " ".join(t for t in texts if t is not None).lower()
    return set(regex.findall(r"[\p{L}\p{N}]+", hay))


def py_track_id(url):
    if url is None:
        return None
    i = url.find("track/")
    if i < 0:
        return None
    rest = url[i + len("track/"):]
    m = std_re.match(r"[^.?]*", rest)
    return m.group(0) or None


@SETTINGS
@given(rows=st.lists(st.tuples(WORDS, st.lists(st.one_of(st.none(), WORDS), max_size=3)),
                     min_size=1, max_size=20),
       phrase=st.sampled_from(["spotify com", "Track", "ク", "é COM", "a b"]))
def test_keyword_match_equals_token_sets(spark, rows, phrase):
    df = spark.createDataFrame(rows, "t string, u array<string>")
    got = [r["m"] for r in df.select(text.matches_phrases(F.col("t"), F.col("u"), [phrase])
                                     .alias("m")).collect()]
    want_tokens = py_tokens([phrase])
    want = [want_tokens <= py_tokens([t] + list(u)) for t, u in rows]
    assert got == want


@SETTINGS
@given(urls=st.lists(st.one_of(st.none(), WORDS.map(lambda s: "https://x.example/" + s)),
                     min_size=1, max_size=30))
def test_track_id_equals_plain_rule(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r["t"] for r in df.select(links.track_id(F.col("u")).alias("t")).collect()]
    assert got == [py_track_id(u) for u in urls]
    assert all(t is None or ("." not in t and "?" not in t) for t in got)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), WORDS), st.one_of(st.none(), WORDS)),
                     min_size=1, max_size=20))
def test_link_record_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "c string, u string")
    enc = df.select("c", "u", records.encode_link_value(F.col("c"), F.col("u")).alias("v"))
    dec = enc.select("c", "u", "v", records.decode_link_value(F.col("v")).alias("r")).collect()
    for r in dec:
        assert (r["r"]["created_at"], r["r"]["expanded_url"]) == (r["c"], r["u"])
        parsed = json.loads(bytes(r["v"]).decode("utf-8"))
        assert set(parsed) == {"created_at", "expanded_url"}


INSTANTS = st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2035, 12, 31))
OFFSETS = st.integers(min_value=-12 * 60, max_value=14 * 60)


@SETTINGS
@given(cases=st.lists(st.tuples(INSTANTS, OFFSETS, st.booleans()), min_size=1, max_size=25))
def test_time_parse_equals_python(spark, cases):
    rows, want = [], []
    for local, minutes, feed_form in cases:
        tz = dt.timezone(dt.timedelta(minutes=minutes))
        aware = local.replace(tzinfo=tz)
        if feed_form:
            text_ = aware.strftime("%a %b %d %H:%M:%S %z %Y")
        else:
            text_ = aware.isoformat()
        rows.append((text_,))
        want.append(aware.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    # Near misses of both shapes must give null.
    rows += [("Mon Jun 02 18:50:00 +00 2025",), ("2025-06-02T18:50:00",), ("2025-13-02T18:50:00Z",)]
    want += [None, None, None]
    df = spark.createDataFrame(rows, "s string")
    got = [r["t"] for r in df.select(times.parse_post_time(F.col("s")).alias("t")).collect()]
    assert got == want


KEYS = st.tuples(st.integers(min_value=0, max_value=3),        # day offset
                 st.integers(min_value=0, max_value=5),        # second within the day
                 st.sampled_from(["A", "B", "Ćira"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.dictionaries(KEYS, st.one_of(st.none(), st.integers(min_value=1, max_value=5)),
                              max_size=8),
       batches=st.lists(st.lists(KEYS, max_size=6), min_size=1, max_size=3))
def test_upsert_matches_a_keyed_model(spark, stored, batches):
    import os
    import tempfile
    import uuid

    from trackpulse.sinks.share_table import ShareTable
    base = dt.datetime(2025, 6, 1, 12, 0, 0)

    def ts(key):
        return base + dt.timedelta(days=key[0], seconds=key[1])

    table = ShareTable(spark, os.path.join(tempfile.mkdtemp(prefix="upsert-prop-"), "t"),
                       f"trackpulse_test.prop_{uuid.uuid4().hex[:8]}").create()
    schema = "created_at timestamp, artist string, count int"
    table.append_rows(spark.createDataFrame([(ts(k), k[2], c) for k, c in stored.items()], schema))
    model = {(ts(k), k[2]): c for k, c in stored.items()}
    for batch in batches:
        rows = [(ts(k), k[2]) for k in batch]
        table.upsert(spark.createDataFrame(rows, "created_at timestamp, artist string"))
        for key in rows:
            model[key] = 1
    got = {(r["created_at"], r["artist"]): r["count"] for r in table.read().collect()}
    assert got == model
    assert table.read().count() == len(model)
