"""Output sinks.

Every sink publishes atomically: Spark writes to a directory that is not yet visible to readers,
then a small commit file publishes the result. Nothing is overwritten in place, so a job can fail
at any point without exposing partial output.
"""
