"""End-to-end batch jobs.

Each job is a function ``job(spark, input_dir, ...)`` that returns a DataFrame. Jobs that write output take an
``output_dir`` and publish a new commit there. If it is omitted, they write to a temporary directory that exists
for the lifetime of the application. The ``sql`` directory contains DuckDB reference implementations that the
tests compare the jobs against.

Functions that take another argument in place of ``input_dir`` read a single file or query a job's output. They
are also exposed as subcommands.
"""
