"""The share table: create, idempotent upsert, legacy-count fixes, compaction
and date-pruned scans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trackpulse.sinks.share_table import ShareTable


def _rows(spark, rows):
    return spark.createDataFrame(rows, "t string, artist string, count int").select(
        F.col("t").cast("timestamp").alias("created_at"), "artist", "count")


def _table(spark, scratch, name):
    return ShareTable(spark, os.path.join(scratch, "shares"), f"trackpulse_test.{name}").create()


def test_create_twice_keeps_rows(spark, scratch):
    t = _table(spark, scratch, "create_twice")
    t.append_rows(_rows(spark, [("2025-06-01 10:00:00", "A", 1), ("2025-06-02 10:00:00", "B", None)]))
    ShareTable(spark, t.location, t.name).create()
    assert sorted(t.read().collect()) == sorted(
        _rows(spark, [("2025-06-01 10:00:00", "A", 1), ("2025-06-02 10:00:00", "B", None)]).collect())


def test_upsert_is_idempotent_and_fixes_counts(spark, scratch):
    t = _table(spark, scratch, "upsert")
    # Made-up stored rows, including legacy counts (3 and null).
    t.append_rows(_rows(spark, [("2025-06-01 10:00:00", "A", 3), ("2025-06-01 10:00:01", "A", 1),
                                ("2025-06-02 09:00:00", "B", None), ("2025-06-03 09:00:00", "C", 5)]))
    batch = _rows(spark, [("2025-06-01 10:00:00", "A", 1), ("2025-06-01 10:00:00", "A", 1),
                          ("2025-06-02 09:00:00", "B", 1), ("2025-06-04 00:00:00", "D", 1)])
    first = t.upsert(batch.select("created_at", "artist"))
    after_one = sorted(t.read().collect())
    second = t.upsert(batch.select("created_at", "artist"))
    after_two = sorted(t.read().collect())
    assert after_one == after_two
    assert first["rewritten"] == ["2025-06-01", "2025-06-02"]
    assert second["rewritten"] == []
    want = sorted(_rows(spark, [("2025-06-01 10:00:00", "A", 1), ("2025-06-01 10:00:01", "A", 1),
                                ("2025-06-02 09:00:00", "B", 1), ("2025-06-03 09:00:00", "C", 5),
                                ("2025-06-04 00:00:00", "D", 1)]).collect())
    assert after_two == want
    # A later batch appends into a date whose folder was swapped by the fix.
    t.upsert(_rows(spark, [("2025-06-01 10:00:02", "E", 1)]).select("created_at", "artist"))
    assert t.scan("2025-06-01 00:00:00", "2025-06-01 23:59:59").count() == 3


def test_compact_keeps_rows_and_reduces_files(spark, scratch):
    t = _table(spark, scratch, "compact")
    rows = [(f"2025-06-0{d} 10:00:{s:02d}", f"a{s % 3}", 1 if s % 7 else None)
            for d in (1, 2) for s in range(30)]
    df = _rows(spark, rows)
    for part in df.randomSplit([1.0] * 5, seed=1):
        t.append_rows(part)
    before = sorted(t.read().collect())
    files_before = len(t.read().inputFiles())
    t.compact(dates=["2025-06-01"])
    assert sorted(t.read().collect()) == before
    files_mid = len(t.read().inputFiles())
    assert files_mid < files_before
    t.compact()
    assert sorted(t.read().collect()) == before
    assert len(t.read().inputFiles()) < files_mid


def test_scan_reads_only_touched_dates(spark, scratch):
    t = _table(spark, scratch, "scan")
    t.append_rows(_rows(spark, [("2025-06-01 23:59:59", "A", 1), ("2025-06-02 00:00:00", "A", 1),
                                ("2025-06-03 12:00:00", "B", 1)]))
    scan = t.scan(dt.datetime(2025, 6, 1, 23, 59, 59), dt.datetime(2025, 6, 2, 0, 0, 0))
    assert scan.count() == 2
    files = scan.inputFiles()
    assert files and all("event_date=2025-06-03" not in f for f in files)
    assert t.scan(dt.datetime(2025, 6, 3), dt.datetime(2025, 6, 1)).count() == 0


def test_catalog_check_fails_on_duplicates_after_listing(spark, scratch):
    import pytest

    from trackpulse.operators import quality
    from trackpulse.plans import catalog as catalog_plans
    # Made-up catalog rows: a repeated id, a padded name, an NFD name.
    rows = [("t1", "a", [("1", "Ada ")], "2025-01-01 00:00:00"),
            ("t1", "a", [("1", "Ada")], "2025-01-01 00:00:00"),
            ("t2", "b", [("2", "Café")], "2025-01-01 00:00:00"),
            ("t3", "c", [], "2025-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "track_id string, track_name string, "
                                     "artists array<struct<artist_id:string,name:string>>, f string")
    df = df.select("track_id", "track_name", "artists", F.col("f").cast("timestamp").alias("fetched_at"))
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "catalog.parquet"))
    report = os.path.join(scratch, "report")
    with pytest.raises(quality.CatalogError):
        catalog_plans.validate_catalog(spark, folder, report_path=report)
    got = sorted((r["track_id"], r["problem"]) for r in spark.read.parquet(report).collect())
    assert got == [("t1", "duplicate_id"), ("t1", "padded_name"), ("t2", "not_nfc"),
                   ("t3", "no_artists")]


def test_trending_from_table_reads_touched_dates(spark, scratch):
    from trackpulse.plans.leaderboards import trending_from_table
    t = _table(spark, scratch, "trending")
    t.append_rows(_rows(spark, [("2025-06-01 23:30:00", "A", 1), ("2025-06-02 00:10:00", "B", 2),
                                ("2025-06-02 00:10:01", "A", None), ("2025-06-05 00:00:00", "C", 9)]))
    got = trending_from_table(t, "2025-06-02 00:20:30").collect()
    assert [(r["rank"], r["artist"], r["total_count"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (1, "B", 2), (2, "A", 1)]


def test_create_refuses_a_name_bound_elsewhere(spark, scratch):
    import pytest
    _table(spark, scratch, "bound")
    with pytest.raises(ValueError):
        ShareTable(spark, os.path.join(scratch, "elsewhere"), "trackpulse_test.bound").create()


def test_post_outcome_rejects_are_quarantined(spark, data_dir, scratch):
    from trackpulse.plans import posts as post_plans
    folder = os.path.join(data_dir, "odd")
    path = os.path.join(scratch, "quarantine")
    outcomes = post_plans.post_outcomes(spark, folder, quarantine_path=path)
    rejected = sorted((r["post_id"], r["received_at"], r["reason"])
                      for r in outcomes.where("reason IS NOT NULL").collect())
    stored = sorted((r["post_id"], r["received_at"], r["reason"])
                    for r in spark.read.parquet(path).collect())
    assert rejected == stored and rejected


def test_catalog_table_has_one_file_per_bucket_and_unique_ids(spark, scratch):
    from trackpulse.operators.quality import CatalogError
    from trackpulse.schemas import CATALOG
    from trackpulse.sinks import catalog_store
    rows = [(f"t{i}", "name", [], None) for i in range(200)]
    catalog = spark.createDataFrame(rows, CATALOG).repartition(5)
    table = catalog_store.write_table(catalog, "trackpulse_test.bucketed", f"{scratch}/catalog", buckets=4)
    assert table.count() == 200 and len(table.inputFiles()) == 4
    with pytest.raises(CatalogError):
        catalog_store.write_table(catalog.union(catalog), "trackpulse_test.repeated", f"{scratch}/repeated")
    assert not spark.catalog.tableExists("trackpulse_test.repeated")
