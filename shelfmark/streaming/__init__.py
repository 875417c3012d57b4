"""Structured Streaming jobs that share their business logic with the batch operators."""
