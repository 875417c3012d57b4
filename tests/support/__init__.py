"""Shared test utilities: synthetic tables, reference implementations and comparison helpers."""
