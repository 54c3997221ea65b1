"""Structured Streaming jobs: micro-batch ingest, fan-out sinks and per-batch jobs.

Every job is a ``foreachBatch`` function over a streaming DataFrame, so the
batch operators run unchanged on each micro-batch.  Sinks write each batch to
its own folder, overwritten when a batch is retried, which makes retries
idempotent; the checkpoint commits a batch only after its function returns.
"""
