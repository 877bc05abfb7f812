"""Calendar expressions on the week column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast import spec


def week_index(week: str | Column = spec.WEEK) -> Column:
    """Weeks since 1970-01-01, rounded down.

    Buckets start on Thursdays (the epoch's weekday); dates are taken as
    they are, so a non-Monday date keeps its own bucket.  ``floor`` rather
    than integer division keeps dates before 1970 in the right bucket.
    """
    days = F.unix_date(F.col(week) if isinstance(week, str) else week)
    return F.floor(days / F.lit(7)).cast("int")


def customer_age_weeks(
    week: str = spec.WEEK, created: str = "customer_created_at"
) -> Column:
    """Whole days from the account's creation date to the week, over 7.

    Fractional; negative when the account was created after the week; null
    when the creation time is unknown.
    """
    return (F.datediff(F.col(week), F.to_date(F.col(created))) / F.lit(7.0)).cast("double")
