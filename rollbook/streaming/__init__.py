"""Structured Streaming jobs that tolerate arbitrarily late data and replayed batches."""
