"""Maintain device profiles and audience sizes from a stream of device reports.

The stored profiles are the only state. They record each device's latest ``seq``, so arbitrarily
late reports are handled correctly without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slotcast.jobs.profiles import AudienceCounts, ProfileTable
from slotcast.streaming.feeds import create_checkpointed_writer


class StreamingProfiles(ProfileTable):
    """A profile table into which every micro-batch of reports is upserted."""

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        return create_checkpointed_writer(reports_df, self.root).foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )


class StreamingAudiences(AudienceCounts):
    """Audience sizes updated incrementally from each micro-batch of reports."""

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        return create_checkpointed_writer(reports_df, self.root).foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )
