"""Format Python values as SQL literals."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_millis(dt: datetime) -> int:
    return (to_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def timestamp(dt: datetime) -> str:
    return f"TIMESTAMP '{to_utc(dt).isoformat()}'"


def timestamp_ntz(dt: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal for the datetime's UTC wall-clock time."""
    return f"TIMESTAMP_NTZ '{to_utc(dt).replace(tzinfo=None).isoformat()}'"


def text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def texts(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def is_in_dates(column: str, dates: Iterable[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"{column} IN ({date_literals})" if date_literals else "FALSE"
