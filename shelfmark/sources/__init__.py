"""Readers and writers for the tables, dataset folders and stores used by the jobs."""
