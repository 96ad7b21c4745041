"""Structured Streaming job execution and state management across micro-batches."""
