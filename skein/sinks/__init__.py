"""Writers for the stores jobs deliver to: upsert and append tables, CSV files,
message topics, search indexes and key-value hashes.

Each writer is built so that delivering the same micro-batch twice leaves the
target as after one delivery: upserts reduce to one row per key first, appends
carry the batch id or a document id derived from the input.
"""
