"""Catalog tables, key-based merges, run locks and scratch space on shared storage."""
