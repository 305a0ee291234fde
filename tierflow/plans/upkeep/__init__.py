"""Table maintenance: reruns, merges, restores, compaction, version expiry and erasure."""
