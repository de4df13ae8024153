"""Structured Streaming forms of the ingestion and roll-up jobs.

Sources are folders of arriving files (Parquet line tables or text). State and
progress live in checkpoint folders, so a stopped query resumes where it left
off. Aggregations run in update mode and every micro-batch writes its changed
rows to its own folder of a change log, replacing that folder if the batch is
replayed; the current table is the latest row per key. Writes are therefore
exactly-once, and each batch writes only the keys it changed.
"""
