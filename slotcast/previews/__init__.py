"""Dry runs of the jobs, for testing a source without modifying published data.

A preview takes ``(spark, source)`` like a report. It runs the real job against an empty scratch
target and returns the output, read back the way a consumer would read it.
"""
