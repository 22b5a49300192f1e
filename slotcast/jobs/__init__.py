"""Batch jobs. Each reads a source, applies the query plans and writes to a target."""
