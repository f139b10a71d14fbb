"""Structured Streaming forms of the jobs.

Batch jobs in ``skein.plans`` compute results over stored tables.  The
functions here run the same logic continuously: stateful running results kept
in checkpointed state (and therefore surviving a stop and restart), per-batch
upserts and seen-sets written idempotently by batch id, and watermarked
window aggregations.  Every streaming query takes its checkpoint location as an
argument; it must be on storage all executors share.
"""
