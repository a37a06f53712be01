"""Incremental (batch-by-batch) and Structured Streaming maintenance of interaction tables."""
