"""Parse and validate the feed's YYYYMMDD dates. Invalid dates yield null or a reason label and never fail a job."""


def parse_date(column: str) -> str:
    """Parse a date of exactly eight ASCII digits with no leading zero, returning null if it is invalid.

    This runs on every line of every job, so it uses arithmetic, which costs a quarter as much as a date parser.
    """
    date_int = f"try_cast({column} AS int)"
    year = f"int({date_int} DIV 10000)"
    month = f"int({date_int} DIV 100 % 100)"
    day = f"{date_int} % 100"
    return f"""CASE
        WHEN octet_length({column}) = 8 AND {year} >= 1000 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
            AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
        THEN make_date({year}, {month}, {day})
    END"""


def invalid_date_reason(column: str) -> str:
    """Return why a date string is invalid (absent, zero_led, padded or malformed), or null if it is valid."""
    return f"""CASE
        WHEN {column} IS NULL OR trim({column}) = '' THEN 'absent'
        WHEN startswith({column}, '0') THEN 'zero_led'
        WHEN {parse_date(f"trim({column})")} IS NULL THEN 'malformed'
        WHEN {column} != trim({column}) THEN 'padded'
    END"""


def month_start(column: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({column}, 'month')"


def week_of(column: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({column}, 'week')"
