"""Batch jobs and reports built from the library's sources, operators and tables."""
