"""Column expressions and supporting batch helpers for operations that have no Spark built-in."""
