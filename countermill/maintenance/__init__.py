"""Batch jobs for table backfills, corrections, compaction and retention."""
