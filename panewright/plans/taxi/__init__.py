"""Taxi trip feature tables: definitions, maintenance jobs and downstream consumers."""
