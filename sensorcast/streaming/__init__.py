"""The reading jobs on a stream of reading lines (Structured Streaming)."""
