"""Catalog lookups: resolve a track id to the name of its first credited
artist, keep the catalog current from lookup responses, and find the ids that
still need a lookup.

The lookup is a plain equi-join. It carries no broadcast hint: the planner
broadcasts the (track_id, artist) projection only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-checks that with measured shuffle sizes; otherwise it is a sort-merge join
whose skewed partitions (one track can be in a tenth of all links) are split
by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackpulse.functions import records
from trackpulse.schemas import ARTIST, LOOKUP_BODY


def first_artist(artists_col: str = "artists"):
    return F.get(F.col(artists_col), 0).getField("name")


def catalog_artists(catalog: DataFrame) -> DataFrame:
    """(track_id, artist): one row per catalog track with a first artist.

    Tracks looked up but not found (empty list) and first entries without a
    name are left out, so an inner join drops them as failed lookups.
    """
    return (catalog.select("track_id", first_artist().alias("artist"))
            .where(F.col("track_id").isNotNull() & F.col("artist").isNotNull()))


def resolve_artists(records: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``artist`` to records keyed by ``track_id``; inner drops failures."""
    return records.join(catalog_artists(catalog), on="track_id", how=how)


CONCLUSIVE = (200, 404)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Lookup log rows with their body decoded against the track schema.

    found: status 200 and the body is a JSON object with an artists array.
    missing: status 404. Anything else is inconclusive and is retried.
    """
    body = F.from_json(F.col("body"), LOOKUP_BODY)
    is_object = records.is_json_object(F.col("body"))
    has_artists = F.coalesce(
        F.json_array_length(F.get_json_object(F.col("body"), "$.artists")).isNotNull(),
        F.lit(False))
    found = (F.col("status") == 200) & is_object & has_artists
    missing = F.col("status") == 404
    return responses.select(
        "track_id", "requested_at", "status",
        F.coalesce(found, F.lit(False)).alias("found"),
        F.coalesce(missing, F.lit(False)).alias("missing"),
        body.alias("parsed"),
    )


def latest_conclusive(responses: DataFrame) -> DataFrame:
    """Per track id, the latest conclusive response (ties: found first).

    Returns track_id, track_name, artists (catalog shape), fetched_at. Chosen
    with max_by over an ordering key, an aggregation with partial combine, so
    heavily retried ids do not gather in one task.
    """
    parsed = parsed_responses(responses).where(F.col("found") | F.col("missing"))
    catalog_artists_of_body = F.transform(
        F.col("parsed.artists"),
        lambda a: F.struct(a.getField("id").alias("artist_id"), a.getField("name").alias("name")),
    )
    row = F.struct(
        F.when(F.col("found"), F.col("parsed.name")).alias("track_name"),
        F.when(F.col("found"), catalog_artists_of_body)
        .otherwise(F.array().cast(T.ArrayType(ARTIST))).alias("artists"),
        F.col("requested_at").alias("fetched_at"),
    )
    order = F.struct(F.col("requested_at"), F.col("found").cast("int"))
    return (parsed.groupBy("track_id")
            .agg(F.max_by(row, order).alias("r"))
            .select("track_id", "r.track_name", "r.artists", "r.fetched_at"))


def merge_lookups(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalog after upserting conclusive lookups; one row per track_id.

    A response replaces the catalog row when it is newer than fetched_at, or
    when the id has no row. A full outer join on the key, so both sides stay
    distributed.
    """
    latest = latest_conclusive(responses).alias("n")
    cur = catalog.select("track_id", "track_name", "artists", "fetched_at").alias("c")
    joined = cur.join(latest, F.col("c.track_id") == F.col("n.track_id"), "full_outer")
    take_new = F.col("c.track_id").isNull() | (
        F.col("n.track_id").isNotNull() & (F.col("n.fetched_at") > F.col("c.fetched_at")))
    return joined.select(
        F.coalesce(F.col("c.track_id"), F.col("n.track_id")).alias("track_id"),
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
          for c in ("track_name", "artists", "fetched_at")],
    )


def settled_ids(responses: DataFrame) -> DataFrame:
    """Track ids with a conclusive answer (status 200 or 404)."""
    return (responses.where(F.col("status").isin(*CONCLUSIVE))
            .select("track_id").distinct())


def unseen_track_ids(track_ids: DataFrame, catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct track ids that are neither in the catalog nor settled by a
    conclusive lookup. Both exclusions are anti-joins on the key."""
    ids = track_ids.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    return (ids.join(catalog.select("track_id"), "track_id", "left_anti")
            .join(settled_ids(responses), "track_id", "left_anti"))


def unanswered_ids(track_ids: DataFrame, catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct track ids that are neither in the catalog nor answered with
    something usable: found with a readable body, or missing."""
    ids = track_ids.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    answered = parsed_responses(responses).where(F.col("found") | F.col("missing"))
    return (ids.join(catalog.select("track_id"), "track_id", "left_anti")
            .join(answered.select("track_id"), "track_id", "left_anti"))


def found_artists(responses: DataFrame) -> DataFrame:
    """(track_id, artist) from the latest found response with a non-empty
    artist list: the artist a later lookup resolved."""
    parsed = parsed_responses(responses).where(
        F.col("found") & (F.size(F.col("parsed.artists")) > 0))
    return (parsed.groupBy("track_id")
            .agg(F.max_by(F.get(F.col("parsed.artists"), 0).getField("name"),
                          F.col("requested_at")).alias("artist"))
            .where(F.col("artist").isNotNull()))


# -- lookups in rounds ------------------------------------------------------

RESOLVE_OUTCOMES = ("found", "missing", "gave_up")


class RecordedResolver:
    """Answers lookups from a recorded log of responses.

    The n-th request for an id (n = 0, 1, ...) gets the n-th recorded
    response for it in request order; past the end of the record the call
    times out (status null). Useful to replay a production log for backfills
    and to drive the round logic without a live service. Ranking per id is
    a window over each id's own responses, which are few.
    """

    def __init__(self, responses: DataFrame):
        from pyspark.sql import Window
        w = Window.partitionBy("track_id").orderBy("requested_at", "status")
        self.log = responses.withColumn("attempt", F.row_number().over(w) - 1)

    def __call__(self, pending: DataFrame, round_no: int) -> DataFrame:
        """pending: (track_id, attempt) -> lookup response rows."""
        answered = pending.join(self.log, ["track_id", "attempt"], "left")
        return answered.select("track_id", "requested_at", "status", "body")


def resolve_in_rounds(track_ids: DataFrame, catalog: DataFrame, resolver,
                      max_attempts: int = 5) -> DataFrame:
    """Look up every id not in the catalog, retrying failed and rate-limited
    ids, until each is found, missing or out of attempts.

    ``resolver(pending, round_no)`` takes (track_id, attempt) rows and
    returns lookup responses (track_id, requested_at, status, body); it may
    call a service from the executors with ``mapInPandas``. Each round is one
    distributed job over the still-pending ids only; rounds are bounded by
    ``max_attempts``. The pending set is checkpointed every round to cut the
    lineage. Returns (track_id, outcome, attempts, artist).
    """
    ids = (track_ids.select("track_id").where(F.col("track_id").isNotNull()).distinct()
           .join(catalog.select("track_id"), "track_id", "left_anti"))
    pending = ids.withColumn("attempt", F.lit(0)).checkpoint(eager=True)
    settled = None
    for round_no in range(max_attempts):
        answers = parsed_responses(resolver(pending, round_no)).join(
            pending, "track_id")
        done = answers.where(F.col("found") | F.col("missing")).select(
            "track_id",
            F.when(F.col("found"), F.lit("found")).otherwise(F.lit("missing")).alias("outcome"),
            (F.col("attempt") + 1).alias("attempts"),
            F.when(F.col("found"), F.get(F.col("parsed.artists"), 0).getField("name"))
            .alias("artist")).checkpoint(eager=True)
        settled = done if settled is None else settled.unionByName(done)
        pending = (pending.join(done.select("track_id"), "track_id", "left_anti")
                   .withColumn("attempt", F.col("attempt") + 1)).checkpoint(eager=True)
        if pending.isEmpty():
            break
    gave_up = pending.select("track_id", F.lit("gave_up").alias("outcome"),
                             F.col("attempt").alias("attempts"),
                             F.lit(None).cast("string").alias("artist"))
    return gave_up if settled is None else settled.unionByName(gave_up)


class PandasResolver:
    """Calls a lookup service from the executors, a batch of ids at a time.

    ``lookup(track_ids: pandas.Series) -> pandas.DataFrame`` returns one row
    per id it answered, with columns track_id, requested_at, status, body;
    it runs inside ``mapInPandas`` on Arrow batches (their size is the
    session's ``spark.sql.execution.arrow.maxRecordsPerBatch``). An id whose
    call failed is returned with a null or error status (or left out) and
    stays pending for the next round. Task retries can repeat calls for the
    ids of a retried batch.
    """

    def __init__(self, lookup):
        self.lookup = lookup

    def __call__(self, pending: DataFrame, round_no: int) -> DataFrame:
        import pandas as pd

        from trackpulse.schemas import LOOKUP_RESPONSES
        lookup = self.lookup
        cols = [f.name for f in LOOKUP_RESPONSES.fields]

        def call(batches):
            for batch in batches:
                answers = lookup(batch["track_id"])
                if answers is None or len(answers) == 0:
                    continue
                yield pd.DataFrame(answers)[cols]

        return pending.select("track_id").mapInPandas(call, LOOKUP_RESPONSES)
