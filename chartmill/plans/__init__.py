"""Batch jobs: load, backfill, compaction, CSV export and ad hoc SQL."""
