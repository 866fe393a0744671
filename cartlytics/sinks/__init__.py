"""Writers: the served warehouse, staged batches and idempotent streaming sinks."""
