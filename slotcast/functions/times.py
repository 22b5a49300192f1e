"""Schedule times, which are ``yyyyMMddHHmmss`` text without a zone.

Arithmetic is done on plain second counts. Zoned timestamps would let the session's time zone shift
the values that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def seconds_since_midnight(clock: str) -> int:
    """Convert an ``HHmmss`` string to seconds since midnight."""
    return int(clock[:2]) * 3600 + int(clock[2:4]) * 60 + int(clock[4:])


def parse_time(text: Column) -> Column:
    """Parse a 14-digit timestamp string to epoch seconds, or return null if it is invalid."""
    # Extracting the fields arithmetically is several times faster than Spark's pattern parser.
    digits = text.try_cast("bigint")
    month_to_minute = [
        F.floor(digits / 100**exponent) % 100 for exponent in (4, 3, 2, 1)
    ]
    minute_ts = F.try_make_timestamp_ntz(
        F.floor(digits / 100**5), *month_to_minute, F.lit(0)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        (minute_ts - _epoch()).cast("bigint") + digits % 100,
    )


def truncate_to_day(seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the day."""
    return seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))


def format_time(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmmss``. The inverse of :func:`parse_time`."""
    timestamp = _epoch() + seconds.cast("interval second")
    return F.translate(timestamp.cast("string"), "-: ", "")
