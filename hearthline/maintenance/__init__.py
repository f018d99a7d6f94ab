"""Data maintenance jobs: merges, backfills, summaries and compaction."""
