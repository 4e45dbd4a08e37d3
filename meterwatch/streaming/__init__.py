"""Structured Streaming versions of the ingest jobs.

Landed files are picked up by Spark's file source (`readStream` with a declared
schema, `maxFilesPerTrigger` bounding each micro-batch) and merged into the
facts in `foreachBatch`. Every batch write is idempotent for its batch id, so a
batch replayed after a failure (same files, same id, from the checkpoint's
offset log) leaves the same result: together with the checkpoint this gives
exactly-once facts.
"""
