"""Catalog maintenance: merge lookup answers, validate, resolve in rounds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import work_dir
from trackpulse.operators import enrich, quality
from trackpulse.sinks import catalog_store
from trackpulse.sinks.lookup_log import LookupLog
from trackpulse.sources.tables import Tables


def merge_lookups_into_catalog(spark: SparkSession, folder: str,
                               output_path: str | None = None, table_name: str | None = None,
                               buckets: int | None = None) -> DataFrame:
    """Upsert conclusive lookups into the catalog and write it back as a
    table bucketed by track_id, ready for the ingest's lookup join."""
    tables = Tables(spark, folder)
    merged = enrich.merge_lookups(tables.catalog(), tables.lookup_responses())
    path = output_path or work_dir(spark, "catalog")
    name = table_name or f"trackpulse.catalog_{uuid.uuid4().hex[:10]}"
    return catalog_store.write_table(merged, name, path, buckets)


def validate_catalog(spark: SparkSession, folder: str, report_path: str | None = None,
                     fail_on_duplicates: bool = True) -> DataFrame:
    """Every (track_id, problem) found in the catalog, written to a report
    folder. A repeated track id then fails the run (``CatalogError``), since
    the lookup join would multiply records; the report lists every problem
    found, duplicates included."""
    problems = quality.catalog_problems(Tables(spark, folder).catalog())
    path = report_path or work_dir(spark, "catalog-problems")
    problems.write.parquet(path)
    report = spark.read.parquet(path)
    if fail_on_duplicates:
        dup = report.where(F.col("problem") == "duplicate_id").limit(5).collect()
        if dup:
            ids = ", ".join(r["track_id"] for r in dup)
            raise quality.CatalogError(
                f"catalog has repeated track ids, e.g. {ids}; problems listed in {path}")
    return report


def look_up_unseen(track_ids: DataFrame, catalog: DataFrame, log_path: str, resolver) -> DataFrame:
    """Ask for the tracks nobody has an answer for yet, and keep the answers.

    ``resolver`` (see ``enrich.PandasResolver``) gets the ids that are neither
    in the catalog nor settled in the lookup log at ``log_path``; its answers
    are appended to the log, which is begun if there is none. Found and missing
    ids are not asked for again; failed ones are, and so are those whose answer
    can't be read. Returns the catalog merged with the log.
    """
    log = LookupLog(catalog.sparkSession, log_path)
    log.ask(track_ids, catalog, resolver)
    return enrich.merge_lookups(catalog, log.answers())


def resolve_and_store_tracks(spark: SparkSession, folder: str, resolver=None, log_path: str | None = None,
                             catalog_name: str | None = None, runs: int = 2) -> DataFrame:
    """Ask for unknown linked tracks in several runs; each writes the catalog back
    under the same name with the tracks found so far.

    Returns for each id how often it was asked for, the last status and the
    artists. The default ``resolver`` answers from the recorded lookup log.
    """
    from trackpulse.operators import links as link_ops
    tables = Tables(spark, folder)
    ids = link_ops.track_records(link_ops.decode(tables.link_messages())).select("track_id")
    resolver = resolver or enrich.RecordedResolver(tables.lookup_responses())
    log_path = log_path or work_dir(spark, "lookup-log")
    name = catalog_name or f"trackpulse.catalog_{uuid.uuid4().hex[:10]}"
    catalog = tables.catalog()
    for _ in range(runs):
        merged = look_up_unseen(ids, catalog, log_path, resolver)
        catalog = catalog_store.write_table(merged, name, work_dir(spark, "catalog"))
    return LookupLog(spark, log_path).summary()


def resolve_until_settled(spark: SparkSession, folder: str, max_attempts: int = 5) -> DataFrame:
    """Resolve every linked track id missing from the catalog in rounds,
    replaying the recorded lookup log as the service's answers."""
    from trackpulse.operators import links as link_ops
    tables = Tables(spark, folder)
    ids = (link_ops.with_track(link_ops.decode(tables.link_messages()))
           .where(F.col("ok")).select("track_id"))
    resolver = enrich.RecordedResolver(tables.lookup_responses())
    return enrich.resolve_in_rounds(ids, tables.catalog(), resolver, max_attempts)


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------

VALIDATE_CATALOG_SQL = """
SELECT DISTINCT track_id, problem FROM (
  SELECT track_id, 'duplicate_id' AS problem FROM catalog GROUP BY track_id HAVING count(*) > 1
  UNION ALL
  SELECT track_id, 'no_artists' FROM catalog WHERE coalesce(len(artists), 0) = 0
  UNION ALL
  SELECT track_id, 'blank_name' FROM (SELECT track_id, unnest(artists).name AS n FROM catalog)
   WHERE n IS NULL OR regexp_replace(n, '^\\s+|\\s+$', '', 'g') = ''
  UNION ALL
  SELECT track_id, 'padded_name' FROM (SELECT track_id, unnest(artists).name AS n FROM catalog)
   WHERE n IS NOT NULL AND regexp_replace(n, '^\\s+|\\s+$', '', 'g') <> n
  UNION ALL
  SELECT track_id, 'not_nfc' FROM (SELECT track_id, unnest(artists).name AS n FROM catalog)
   WHERE n IS NOT NULL AND nfc_normalize(n) <> n
)
"""

MERGE_LOOKUPS_INTO_CATALOG_SQL = """
WITH r AS (
  SELECT track_id, timezone('UTC', requested_at) AS requested_at, status, body,
         (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.artists') = 'ARRAY', false) ELSE false END) AS found
  FROM lookup_responses),
c AS (SELECT * FROM r WHERE found OR status = 404),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id
        ORDER BY requested_at DESC, found DESC) AS rn FROM c) WHERE rn = 1),
n AS (SELECT track_id,
        CASE WHEN found THEN json_extract_string(body, '$.name') END AS track_name,
        CASE WHEN found THEN list_transform(
              CAST(json_extract(body, '$.artists') AS JSON[]),
              lambda x: {'artist_id': json_extract_string(x, '$.id'),
                    'name': json_extract_string(x, '$.name')})
             ELSE [] END AS artists,
        requested_at AS fetched_at FROM l)
SELECT coalesce(o.track_id, n.track_id) AS track_id,
  CASE WHEN o.track_id IS NULL OR (n.track_id IS NOT NULL AND n.fetched_at > timezone('UTC', o.fetched_at))
       THEN n.track_name ELSE o.track_name END AS track_name,
  CASE WHEN o.track_id IS NULL OR (n.track_id IS NOT NULL AND n.fetched_at > timezone('UTC', o.fetched_at))
       THEN n.artists ELSE o.artists END AS artists,
  CASE WHEN o.track_id IS NULL OR (n.track_id IS NOT NULL AND n.fetched_at > timezone('UTC', o.fetched_at))
       THEN n.fetched_at ELSE timezone('UTC', o.fetched_at) END AS fetched_at
FROM catalog o FULL OUTER JOIN n ON o.track_id = n.track_id
"""
