"""Read-only reports on the schedule, the policy and the audience.

Every report takes ``(spark, source)``, where the source is a Parquet folder or a mapping of tables,
and returns a DataFrame. Date-dependent reports also take a ``Run``.
"""
