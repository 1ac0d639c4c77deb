"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(expr(_EPOCH), timestamp)
