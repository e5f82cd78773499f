"""trackpulse: rank the music artists people share in social posts, on Spark.

Posts carry links; links name tracks; a catalog names each track's artists.
The library turns posts (or link records from a topic) into one stored share
per artist and second, and answers trailing-window totals and top-k
leaderboards over the stored shares. Every step is a DataFrame -> DataFrame
function, so the same code runs in batch jobs and in Structured Streaming
micro-batches.

Sub-packages:

* ``functions``  column expressions (keyword tokens, track ids, time parsing,
  window bounds, labels, JSON encoding)
* ``sources``    readers for posts, landed feed lines, topic records, the
  catalog, lookup logs, refresh ticks and the share table
* ``operators``  filters, lookups, collapses, aggregates, rankings, sliding
  window evaluation, sketches and data-quality checks
* ``sinks``      the keyed share table (create, upsert, compact), topic
  publishing, quarantine and catalog write-back
* ``streaming``  micro-batch ingest, the producer stream, live leaderboard
  and running reject counts
* ``plans``      end-to-end jobs, one per query, each taking a table folder
"""

from trackpulse.config import Defaults, configure_session

__all__ = ["Defaults", "configure_session"]
