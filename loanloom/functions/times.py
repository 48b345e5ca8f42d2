"""SQL expression builders for time arithmetic. Every day has 86,400 seconds, regardless of the session time zone."""

SECONDS_PER_DAY = 86_400


def interval_between(start: str, end: str) -> str:
    """Return the interval from one date or timestamp to another."""
    return f"(cast({end} as timestamp_ntz) - cast({start} as timestamp_ntz))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, with microsecond precision.

    Dates use a much cheaper formula. The types are known at planning time, so the unused branch is optimized away.
    """
    date_seconds = f"datediff({end}, {start}) * {SECONDS_PER_DAY}D"
    timestamp_seconds = (
        f"double(cast({interval_between(start, end)} as decimal(18, 6)))"
    )
    return f"if(typeof({start}) = 'date' and typeof({end}) = 'date', {date_seconds}, {timestamp_seconds})"


def days_since_epoch(time: str) -> str:
    """Convert a date or timestamp to fractional days since the Unix epoch."""
    epoch = "date '1970-01-01'"
    return f"({seconds_between(epoch, time)} / {SECONDS_PER_DAY})"


def days_to_new_year(time: str) -> str:
    """Return the signed days to the nearest 1 January, negative if it has passed. Ties resolve to the earlier date."""
    days_since = f"(dayofyear({time}) - 1)"
    days_until = f"datediff(add_months(trunc({time}, 'year'), 12), {time})"
    return f"bigint(if({days_since} <= {days_until}, -{days_since}, {days_until}))"
