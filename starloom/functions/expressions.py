"""Format identifiers and literals for Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from typing import Any


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Build a SQL string literal, escaping ``${`` to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, sorted(values)))
    return f"{expr} IN ({literals})" if literals else "false"


def date_literal(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)"


def complex_literal(value: Any, data_type: str) -> str:
    """Build an array, map or struct literal from a list or dict."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"
