"""Typing of document values: which kind a value is, and how its text converts to a column type."""

from __future__ import annotations

from starloom.functions.expressions import literal

_INTEGER = r"-?(?:0|[1-9]\d*+)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# The only spellings that each type accepts. A plain cast would also take ' 12', '1d', 'NaN' or a bare year.
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "double": _INTEGER + r"(?:\.\d++)?(?:[eE][+-]?\d++)?",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}

# The column type that stores each inferred type of scalars. An object is stored as the text of its link.
COLUMN_TYPES = {
    "boolean": "boolean",
    "double": "double",
    "long": "bigint",
    "string": "string",
    "timestamp": "timestamp_ntz",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# All the whole days that 64-bit microseconds can hold, some 292,000 years either way.
_MAX_EPOCH_MILLIS = 2**63 // 86_400_000_000 * 86_400_000


def try_cast_strict(text: str, column_type: str) -> str:
    """A value's plain text as ``column_type``; null if it does not fit. Nothing is rounded or trimmed."""
    if column_type == "string":
        return text
    spelling = literal(rf"\A(?:{_TYPE_PATTERNS[column_type]})\z")
    return f"if({text} RLIKE {spelling}, try_cast({text} AS {column_type}), NULL)"


def infer_value_type(json_type: str, text: str) -> str:
    """Whether a value is a boolean, long, double, timestamp, string or object. Arrays count as strings."""
    return f"""CASE {json_type} WHEN 'string' THEN if({try_cast_strict(text, "timestamp_ntz")} IS NULL, 'string', 'timestamp')
                                WHEN 'number' THEN if({try_cast_strict(text, "bigint")} IS NULL, 'double', 'long')
                                WHEN 'array' THEN 'string'
                                ELSE {json_type} END"""


def common_type(sorted_kinds: str) -> str:
    """The narrowest inferred type that holds values of all these kinds."""
    return f"""CASE WHEN {sorted_kinds} = array('double', 'long') THEN 'double'
                    WHEN size({sorted_kinds}) = 1 THEN get({sorted_kinds}, 0)
                    ELSE 'string' END"""


def from_epoch_millis(millis: str) -> str:
    """UTC time without zone, whatever the session's zone; null where it would overflow."""
    in_range = f"{millis} BETWEEN -{_MAX_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}"
    return f"if({in_range}, {_EPOCH} + INTERVAL '0.001' SECOND * {millis}, NULL)"


def epoch_micros(time: str) -> str:
    return micros_between(_EPOCH, time)


def micros_between(start: str, end: str) -> str:
    """The distance between two times without zone. ``timestampdiff`` would apply the session's daylight saving."""
    return f"CAST(CAST({end} - {start} AS decimal(19, 6)) * 1000000 AS bigint)"
