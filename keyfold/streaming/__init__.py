"""Structured Streaming jobs. Each persists its state in store tables and commits once per micro-batch."""
