"""Log maintenance: publishing, validation, deduplication, compaction and profiling."""
