"""Structured Streaming jobs: link ingest, producer, live leaderboard and
running reject counts. Each job applies the batch operators per micro-batch
with ``foreachBatch``, or runs them as a stateful aggregate."""
