"""Batch jobs that write to a store: setup, publishing, bulk loads and maintenance."""
