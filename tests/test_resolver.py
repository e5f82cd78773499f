"""Lookup rounds with a fake service: only ids missing from the catalog are
asked for, conclusive answers settle, failures are retried."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from trackpulse.operators import enrich


def test_rounds_with_fake_service(spark):
    # A made-up service: "good" is found, "gone" is missing, "flaky" fails
    # twice then answers, "down" always times out.
    asked = spark.sparkContext.accumulator(0)

    def lookup(ids: pd.Series) -> pd.DataFrame:
        rows = []
        now = dt.datetime(2025, 6, 1)
        for tid in ids:
            asked.add(1)
            if tid == "good":
                rows.append((tid, now, 200, '{"id": "good", "name": "Song", '
                                            '"artists": [{"id": "a1", "name": "Ada"}]}'))
            elif tid == "gone":
                rows.append((tid, now, 404, '{"error": "not found"}'))
            elif tid.startswith("flaky"):
                rows.append((tid, now, 429, "rate limited"))
            else:
                rows.append((tid, now, None, None))
        return pd.DataFrame(rows, columns=["track_id", "requested_at", "status", "body"])

    ids = spark.createDataFrame([("good",), ("gone",), ("flaky",), ("down",), ("known",),
                                 ("good",), (None,)], "track_id string")
    catalog = spark.createDataFrame([("known", "K", [("x", "X")], dt.datetime(2025, 1, 1))],
                                    "track_id string, track_name string, "
                                    "artists array<struct<artist_id:string,name:string>>, "
                                    "fetched_at timestamp")
    out = enrich.resolve_in_rounds(ids, catalog, enrich.PandasResolver(lookup), max_attempts=3)
    got = {r["track_id"]: (r["outcome"], r["attempts"], r["artist"]) for r in out.collect()}
    assert got == {
        "good": ("found", 1, "Ada"),
        "gone": ("missing", 1, None),
        "flaky": ("gave_up", 3, None),
        "down": ("gave_up", 3, None),
    }
    # The known id is never asked for; settled ids are not asked again.
    assert asked.value == 2 + 2 * 3


def test_recorded_resolver_replays_log(spark):
    log = spark.createDataFrame([
        ("t1", "2025-06-01 00:00:00", 429, None),
        ("t1", "2025-06-01 00:01:00", 200, '{"id":"t1","name":"n","artists":[{"id":"1","name":"Bo"}]}'),
        ("t2", "2025-06-01 00:00:00", 404, None),
    ], "track_id string, t string, status int, body string").select(
        "track_id", F.col("t").cast("timestamp").alias("requested_at"), "status", "body")
    ids = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "track_id string")
    catalog = spark.createDataFrame([], "track_id string, track_name string, "
                                        "artists array<struct<artist_id:string,name:string>>, "
                                        "fetched_at timestamp")
    out = enrich.resolve_in_rounds(ids, catalog, enrich.RecordedResolver(log), max_attempts=4)
    got = {r["track_id"]: (r["outcome"], r["attempts"], r["artist"]) for r in out.collect()}
    assert got == {"t1": ("found", 2, "Bo"), "t2": ("missing", 1, None), "t3": ("gave_up", 4, None)}


def test_answers_are_kept_between_runs(spark, scratch):
    from trackpulse.plans.catalog import look_up_unseen
    from trackpulse.schemas import CATALOG
    asked = spark.sparkContext.accumulator(0)

    # A made-up service that finds "good", doesn't know "gone" and fails on "down".
    def lookup(ids: pd.Series) -> pd.DataFrame:
        asked.add(len(ids))
        answers = {"good": (200, '{"id": "good", "name": "Song", "artists": [{"id": "a1", "name": "Ada"}]}'),
                   "gone": (404, None), "down": (503, None)}
        return pd.DataFrame([(i, dt.datetime(2025, 6, 1), *answers[i]) for i in ids],
                            columns=["track_id", "requested_at", "status", "body"])

    ids = spark.createDataFrame([("good",), ("gone",), ("down",), ("good",), (None,)], "track_id string")
    catalog, log = spark.createDataFrame([], CATALOG), f"{scratch}/lookups"
    for total in (3, 4):
        merged = look_up_unseen(ids, catalog, log, enrich.PandasResolver(lookup))
        assert {r["track_id"]: [a["name"] for a in r["artists"]] for r in merged.collect()} == {"good": ["Ada"], "gone": []}
        assert asked.value == total
