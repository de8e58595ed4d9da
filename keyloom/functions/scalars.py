"""SQL expressions that convert document values to typed scalars. Invalid values become null."""

from __future__ import annotations

from keyloom.functions.quoting import literal
from keyloom.functions.variants import Json

_ZONED_TIMESTAMP_PATTERN = literal(
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[-+]\d\d(?::?\d\d)?)\z"
)
_PLAIN_NUMBER_PATTERN = literal(r"^ *-?\d+(?:\.\d+)? *\z")

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_FORMAT_PATTERNS = {
    "boolean": r"^(?i:true|false)\z",
    "integer": r"^-?\d+\z",
    "decimal": r"^-?\d+\.\d+\z",
    "date": rf"{_DATE_PATTERN}\z",
    "timestamp": rf"{_DATE_PATTERN}T{_TIME_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[-+]{_TIME_PATTERN})?\z",
}

# The range of years 1 to 9999 in epoch milliseconds. Most clients, including Python, can't
# represent timestamps outside this range.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_utc_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC, in any session time zone."""
    with_seconds = (
        f"if(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    timestamp = f"try_cast(replace({with_seconds}, ',', '.') AS timestamp)"
    is_valid = f"{text} RLIKE {_ZONED_TIMESTAMP_PATTERN} AND {_in_range(f'unix_millis({timestamp})')}"
    return f"if({is_valid}, {_epoch_micros_to_timestamp(f'unix_micros({timestamp})')}, NULL)"


def epoch_millis_to_utc(value: Json) -> str:
    """Convert a JSON integer in epoch milliseconds to a UTC timestamp."""
    millis = value.cast("bigint")
    is_valid = (
        f"schema_of_variant({value.variant()}) = 'BIGINT' AND {_in_range(millis)}"
    )
    return f"if({is_valid}, {_epoch_micros_to_timestamp(f'{millis} * 1000')}, NULL)"


def reading(value: Json) -> str:
    """Cast a JSON number, or a plain decimal string with optional space padding, to a double."""
    is_numeric = (
        f"{value.text()} RLIKE {_PLAIN_NUMBER_PATTERN} OR {value.kind()} = 'number'"
    )
    return f"if({is_numeric}, {value.cast('double')}, NULL)"


def infer_text_format(text: str) -> str:
    """Classify text as boolean, integer, decimal, date, timestamp or string; null if empty."""
    valid_date_check = f" AND try_cast(left({text}, 10) AS date) IS NOT NULL"
    when_clauses = " ".join(
        f"WHEN {text} RLIKE {literal(pattern)}{valid_date_check if _DATE_PATTERN in pattern else ''} THEN '{name}'"
        for name, pattern in _FORMAT_PATTERNS.items()
    )
    return f"CASE {when_clauses} WHEN {text} != '' THEN 'string' END"


def _in_range(millis: str) -> str:
    return f"{millis} BETWEEN {_MIN_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}"


def _epoch_micros_to_timestamp(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
