"""Spark jobs that build daily message policies, history and audiences for TV set-top boxes."""

from slotcast.run import Run

__all__ = ["Run"]
