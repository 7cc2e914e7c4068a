"""Batch jobs and the catalog of named analyses."""
