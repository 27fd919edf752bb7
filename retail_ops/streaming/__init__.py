"""Structured Streaming jobs that keep stored tables current as rows arrive.

Each job reads its sources with ``readStream`` and merges every micro-batch
into Parquet tables with :func:`retail_ops.streaming.upsert.merge_into`.
Merges are idempotent (a key keeps its latest row), so a micro-batch that
is replayed after a failure changes nothing, and the stream's checkpoint
restarts it from the last committed batch.
"""
