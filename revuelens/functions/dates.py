"""Date arithmetic and the time-discount formulas, as native column expressions.

``days(a, b)`` is the floor of the time from ``a`` to ``b`` in 24-hour units. It is
deliberately not ``datediff`` (calendar days) nor ``timestampdiff(DAY)`` (which
truncates toward zero): 47 hours is 1 day and minus 47 hours is -2 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default snapshot time of the platform's counters and the platform's origin.
SNAPSHOT = dt.datetime(2020, 3, 25, 19, 13, 1)
ORIGIN = dt.datetime(2004, 7, 1, 0, 0, 0)
# Fixed "today" used by the exploratory age studies.
AGE_REFERENCE = dt.datetime(2021, 2, 1, 0, 0, 0)

MICROS_PER_DAY = 86_400_000_000


def ts(value: dt.datetime | Column | str) -> Column:
    """A TIMESTAMP_NTZ column from a Python datetime, a column or a column name."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.col(value) if isinstance(value, str) else value


def days(start, end) -> Column:
    """Floor of ``end - start`` in 24-hour units, as a long; null if either side is null."""
    micros = F.timestamp_diff("MICROSECOND", ts(start), ts(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY)))


def target_time_discount(votes, date, snapshot=SNAPSHOT) -> Column:
    """Votes per year of age at the snapshot: ``votes / max(days(date, S), 1) * 365``; 0.0 on null input."""
    votes, date = ts(votes), ts(date)
    age = F.greatest(days(date, snapshot), F.lit(1))
    return F.when(votes.isNull() | date.isNull(), F.lit(0.0)).otherwise(votes.cast("double") / age * 365)


def member_time_discount(x, member_since, date, snapshot=SNAPSHOT) -> Column:
    """Rewind a member counter read at the snapshot to the review date.

    With ``start = member_since - 24h``: ``x / max(days(start, S), 1) * max(days(start, date), 1)``,
    0.0 when ``x``, ``date`` or ``member_since`` is null.
    """
    x, since, date = ts(x), ts(member_since), ts(date)
    start = since - F.expr("INTERVAL 24 HOURS")
    total = F.greatest(days(start, snapshot), F.lit(1))
    elapsed = F.greatest(days(start, date), F.lit(1))
    return (F.when(x.isNull() | date.isNull() | since.isNull(), F.lit(0.0))
            .otherwise(x.cast("double") / total * elapsed))


def platform_time_discount(x, date, origin=ORIGIN, snapshot=SNAPSHOT) -> Column:
    """Rewind a business counter in proportion to the platform's age: 0.0 when ``x`` or ``date`` is null."""
    x, date = ts(x), ts(date)
    total = F.greatest(days(origin, snapshot), F.lit(1))
    elapsed = F.greatest(days(origin, date), F.lit(1))
    return F.when(x.isNull() | date.isNull(), F.lit(0.0)).otherwise(x.cast("double") / total * elapsed)
