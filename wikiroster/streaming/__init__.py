"""Structured Streaming jobs: dump rows and records arriving in micro-batches.

Each job reads its source with ``readStream`` and a declared schema.  Keyed
state that only grows (per-page counts, keys already seen) lives in Spark's
state store; tables that must be upserted (current pages, the merged roster)
are folded with ``foreachBatch`` into a new version written from the previous
version and that batch only.  A batch run again after a failure or restart
rewrites the same folder with the same rows: progress is checkpointed by Spark
and nothing is lost or applied twice.
"""
