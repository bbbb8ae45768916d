"""ISO-8601 reading timestamps on a zone-less clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After deleting every 'Z': date, 'T' or one space, HH:MM or HH:MM:SS with an optional
# fraction of 1 to 6 digits, and nothing else. Offsets such as +01:00 are rejected on
# purpose: a cast would drop them silently and move the reading to another hour.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def iso_timestamp(raw: Column | str) -> Column:
    """Raw timestamp text -> TIMESTAMP_NTZ, read as written (a 'Z' is deleted, not converted).

    Null when the text is not of the accepted shape or names no real calendar time.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.replace(raw, F.lit("Z"), F.lit(""))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def floor_hour(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour, from its wall-clock fields (no session zone involved,
    so daylight-saving switches of the session zone cannot move a reading)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds of a TIMESTAMP_NTZ since 1970-01-01 00:00 on the same zone-less clock.

    Built from the wall-clock fields, so an hour a session zone skips at a daylight-saving
    switch still counts as one hour.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def iso_timestamp_sql(col: str) -> str:
    """The same reading as DuckDB SQL (reference queries in tests); hours above 23 rejected."""
    s = f"replace({col}, 'Z', '')"
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
    return f"(CASE WHEN regexp_full_match({s}, '{shape}') THEN try_cast(replace({s}, 'T', ' ') AS TIMESTAMP) END)"
