"""The stored share table: one row per (artist, second), laid out by date.

A parquet table registered in the session catalog and partitioned by
``event_date`` (the UTC date of ``created_at``). Parquet enforces no keys, so
the writer does:

* ``create``   namespace and table if absent; existing files are adopted
               (partitions recovered), never rewritten.
* ``upsert``   a batch of shares keyed by (artist, created_at). Only the
               dates the batch touches are read. Keys not stored yet are
               appended; the rare stored key whose count is not 1 is fixed by
               rewriting its date into a new folder and pointing the catalog
               partition at it. Running the same batch again changes nothing.
* ``remove``   take shares back by key; only the dates that hold them are
               rewritten.
* ``compact``  rewrite dates into few large files, swapping each date's
               folder in the catalog in one metadata step, so readers of the
               table see the old or the new files of a date, never both.

The folder ``_locations`` beside the data records where each moved date lives.
``create`` registers dates from it, so a session with a new catalog finds the
current files.

Replaced folders are left in place for readers that listed them before the
swap; removing them after a retention period is an operator's task. The table
assumes a single writer at a time.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import Staged, ensure_dir, ensure_namespace
from trackpulse.operators.shares import collapse, in_range
from trackpulse.schemas import SHARES_DDL

KEY = ["artist", "created_at"]
MOVES_DDL = "event_date STRING, folder STRING, version BIGINT"


def _norm_path(path: str) -> str:
    path = path.rstrip("/")
    return path[len("file:"):] if path.startswith("file:") else path


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


class ShareTable:
    def __init__(self, spark: SparkSession, location: str,
                 name: str = "trackpulse.artist_shares"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name

    @classmethod
    def in_work_dir(cls, spark: SparkSession, label: str = "shares") -> "ShareTable":
        """A new table with a unique name under the job's work folder."""
        from trackpulse.config import work_dir
        location = work_dir(spark, label)
        name = f"trackpulse.{label.replace('-', '_')}_{uuid.uuid4().hex[:10]}"
        return cls(spark, location, name)

    # -- definition -----------------------------------------------------
    def create(self) -> "ShareTable":
        """Create the namespace and table when absent; never drop or rewrite."""
        namespace = self.name.rsplit(".", 1)[0] if "." in self.name else None
        if namespace:
            ensure_namespace(self.spark, namespace)
        ensure_dir(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({SHARES_DDL}, event_date DATE) "
            f"USING parquet PARTITIONED BY (event_date) "
            f"LOCATION '{_quote(self.location)}'")
        # An existing table of that name must live where this one points.
        details = {r["col_name"]: r["data_type"] for r in
                   self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}
        if _norm_path(details.get("Location", "")) != _norm_path(self.location):
            raise ValueError(f"table {self.name} exists at {details.get('Location')}, "
                             f"not at {self.location}")
        # Register date folders already present at the location.
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        moved = self._moves().groupBy("event_date").agg(F.max_by("folder", "version").alias("folder"))
        for row in moved.collect():
            self._point(row["event_date"], row["folder"])
        return self

    def _moves(self) -> DataFrame:
        """Every move of a date to another folder; the last version counts."""
        path = f"{self.location}/_locations"
        ensure_dir(self.spark, path)
        return self.spark.read.schema(MOVES_DDL).parquet(path)

    def _point(self, date: str, folder: str) -> None:
        """Point a date's catalog partition at ``folder`` under the location."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (event_date='{date}')")
        self.spark.sql(f"ALTER TABLE {self.name} PARTITION (event_date='{date}') "
                       f"SET LOCATION '{_quote(self.location)}/{folder}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select("created_at", "artist", "count")

    def scan(self, lo, hi) -> DataFrame:
        """Rows with lo <= created_at <= hi; only the dates in [lo, hi] are
        listed and read (partition filter), and the time range is pushed to
        the parquet row-group statistics."""
        t = self.spark.table(self.name)
        lo_c, hi_c = _ts(lo), _ts(hi)
        return (t.where((F.col("event_date") >= F.to_date(lo_c))
                        & (F.col("event_date") <= F.to_date(hi_c)))
                .where(in_range(lo_c, hi_c))
                .select("created_at", "artist", "count"))

    def dates(self) -> list:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    # -- writes -----------------------------------------------------------
    def upsert(self, shares: DataFrame) -> dict:
        """Merge shares (created_at, artist) into the table with count 1.

        Returns the dates the batch touched and the dates rewritten.
        """
        with Staged(self.spark, "upsert-staging") as stage:
            return self._upsert(shares, stage)

    def _upsert(self, shares: DataFrame, stage: Staged) -> dict:
        # Staged: the batch is read several times below and a lost executor
        # must not make it differ between those reads.
        new = stage(collapse(shares).withColumn("event_date", F.to_date("created_at")))
        # Per touched date, the batch's time span: one row per date.
        spans = stage(new.groupBy("event_date")
                      .agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")))
        touched = [r["event_date"] for r in spans.select("event_date").collect()]
        if not touched:
            return {"touched": [], "rewritten": []}
        existing = set(self.dates())
        if not any(str(d) in existing for d in touched):
            # No stored date is touched (a first load, a new day): nothing
            # can collide, append directly.
            self._append(new)
            self.spark.catalog.refreshTable(self.name)
            return {"touched": sorted(str(d) for d in touched), "rewritten": []}
        # Stored rows that can share a key with the batch: the touched dates
        # (partition pruning) within the batch's whole time span (pushed to the
        # row-group statistics of time-sorted files) and each date's own.
        whole = spans.agg(F.unix_micros(F.min("lo")), F.unix_micros(F.max("hi"))).first()
        stored = (self.spark.table(self.name).where(F.col("event_date").isin(touched))
                  .where(in_range(*(F.timestamp_micros(F.lit(t)) for t in whole)))
                  .join(F.broadcast(spans), "event_date")
                  .where(in_range(F.col("lo"), F.col("hi"))).drop("lo", "hi"))
        # Stored rows hit by the batch: a semi-join whose build side is the
        # batch's keys, so stored rows are streamed, not shuffled, when the
        # batch is small; staged because it is used twice.
        hits = stage(stored.join(new.select(*KEY), KEY, "left_semi"))
        to_fix = hits.where(~F.col("count").eqNullSafe(F.lit(1)))
        fix_dates = [r[0] for r in to_fix.select("event_date").distinct().collect()]
        fresh = new.join(hits.select(*KEY), KEY, "left_anti")
        if fix_dates:
            fixed = (self.spark.table(self.name).where(F.col("event_date").isin(fix_dates))
                     .join(to_fix.select(*KEY), KEY, "left_anti")
                     .unionByName(to_fix.select("created_at", "artist", F.lit(1).alias("count"),
                                                "event_date"))
                     .unionByName(fresh.where(F.col("event_date").isin(fix_dates))))
            self._swap_dates(fixed, fix_dates)
            fresh = fresh.where(~F.col("event_date").isin(fix_dates))
        self._append(fresh)
        self.spark.catalog.refreshTable(self.name)
        return {"touched": sorted(str(d) for d in touched),
                "rewritten": sorted(str(d) for d in fix_dates)}

    def remove(self, shares: DataFrame) -> list:
        """Take shares (created_at, artist) out of the table.

        Only dates that hold one of them are rewritten, each into a new folder.
        Returns these dates; removing the same shares again changes nothing.
        """
        with Staged(self.spark, "remove-staging") as stage:
            gone = stage(collapse(shares).select(*KEY, F.to_date("created_at").alias("event_date")))
            held = self.spark.table(self.name).join(gone, [*KEY, "event_date"], "left_semi")
            dates = [r[0] for r in held.select("event_date").distinct().collect()]
            if dates:
                self._swap_dates(self.spark.table(self.name).where(F.col("event_date").isin(dates))
                                 .join(gone, [*KEY, "event_date"], "left_anti"), dates)
                self.spark.catalog.refreshTable(self.name)
        return sorted(str(d) for d in dates)

    def append_rows(self, rows: DataFrame) -> None:
        """Append stored rows as they are (used to load an existing table)."""
        self._append(rows.withColumn("event_date", F.to_date("created_at")))
        self.spark.catalog.refreshTable(self.name)

    def compact(self, dates=None, rows_per_file: int = 5_000_000) -> list:
        """Rewrite dates into few files and swap each date atomically.

        ``dates`` limits the rewrite to those event dates (for example the
        dates a day of ingest appended to); by default every date.
        """
        t = self.spark.table(self.name)
        if dates is not None:
            dates = [str(d) for d in dates]
            if not dates:
                return []
            t = t.where(F.col("event_date").isin(dates))
        n = t.count()
        if n == 0:
            return []
        parts = max(1, math.ceil(n / rows_per_file))
        # Range partitioning on (date, time, artist) keeps each task's files
        # to one or two dates, makes each file a slice of time (range scans
        # skip whole files) and bounds every file's size; artist as the last
        # key splits even a burst second across tasks.
        laid_out = (t.repartitionByRange(parts, "event_date", "created_at", "artist")
                    .sortWithinPartitions("event_date", "created_at"))
        written = self._swap_dates(laid_out, None)
        self.spark.catalog.refreshTable(self.name)
        return written

    # -- helpers ----------------------------------------------------------
    def _append(self, rows: DataFrame) -> None:
        """Append rows to their date partitions.

        Range partitioning on (date, time, artist) gives balanced tasks that
        each write a slice of time of one or two dates, so a date gets few
        files even when one date or one second dominates, and time-range
        scans skip whole files; sorting by time within a file tightens the
        row-group statistics too.
        """
        (rows.select("created_at", "artist", "count", "event_date")
         .repartitionByRange("event_date", "created_at", "artist")
         .sortWithinPartitions("event_date", "created_at")
         .write.insertInto(self.name))

    def _swap_dates(self, rows: DataFrame, dates) -> list:
        """Write ``rows`` into a new version folder and point each written
        date's catalog partition at it."""
        version = f"{self.location}/_v-{uuid.uuid4().hex[:12]}"
        (rows.select("created_at", "artist", "count", "event_date")
         .write.partitionBy("event_date").parquet(version))
        written = {str(r[0]) for r in self.spark.read.parquet(version)
                   .select("event_date").distinct().collect()}
        if dates is not None:
            # A date whose rows all moved elsewhere still gets its new, empty
            # content: write an empty folder for it.
            for d in dates:
                if str(d) not in written:
                    (self.spark.createDataFrame([], SHARES_DDL)
                     .write.parquet(f"{version}/event_date={d}"))
                    written.add(str(d))
        # Recorded first: should the job end here, the next session finds the
        # new files, which hold the same rows.
        folder = version.rsplit("/", 1)[1]
        number = (self._moves().agg(F.max("version")).first()[0] or 0) + 1
        moves = [(d, f"{folder}/event_date={d}", number) for d in sorted(written)]
        (self.spark.createDataFrame(moves, MOVES_DDL).coalesce(1)
         .write.mode("append").parquet(f"{self.location}/_locations"))
        for date, moved_to, _ in moves:
            self._point(date, moved_to)
        return sorted(written)


def _ts(value):
    from trackpulse.functions.times import ts_literal
    from pyspark.sql import Column
    return value if isinstance(value, Column) else ts_literal(value)
