"""Structured Streaming versions of the batch jobs, for results needed before the next build.

Each class manages a result stored under one root directory. ``follow`` takes streaming DataFrames
and returns a ``DataStreamWriter`` that is ready to start, and ``read`` returns the current result.
Checkpoints are stored under the same root and every sink is idempotent on micro-batch replay, so a
stream can be stopped or killed and then restarted without losing or duplicating rows.
"""
