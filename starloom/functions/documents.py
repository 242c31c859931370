"""Column functions that parse JSON documents with arbitrary schemas.

Flat documents are parsed in the JVM (see ``flat_json``); the rest fall back to Python UDFs. Spark's JSON functions
cannot handle those: they do not recurse to arbitrary depth, ``variant`` sorts fields, and numbers are reformatted.
Field order matters because a nested object is represented by its *link* (the value of its first field), and numbers
stored in string columns must keep their original formatting.

The top-level ``_id`` is never treated as a field, and dotted names are interpreted as nested paths.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from json.encoder import encode_basestring
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import flat_json
from starloom.functions.arrow import arrow_row_udf

# Matches an escaped backslash, a surrogate pair, or a lone surrogate (captured), which UTF-8 cannot encode.
_ESCAPES = re.compile(
    r"\\\\|\\ud[89ab]..\\ud[c-f]..|(\\ud[89a-f][0-9a-f]{2})", re.IGNORECASE
)
_JSON_LITERALS = {None: "null", True: "true", False: "false"}


def document_cells(text: str) -> Column:
    """Map each field's dotted path to its JSON type and stored text, recursing into objects but not arrays."""
    cell_expr = f"struct({flat_json.json_type('value')} AS json_type, {flat_json.stored_text('value')} AS text)"
    return _opened(
        text, f"map_from_entries({flat_json.fields(text, cell_expr)})", _nested_cells
    )


def flat_objects(text: str) -> Column:
    """Return the fields, as stored text, of the root object (null ``path``) and of each non-empty nested object."""
    texts_expr = (
        f"map_from_entries({flat_json.fields(text, flat_json.stored_text('value'))})"
    )
    return _opened(
        text,
        f"array(struct(CAST(NULL AS string) AS path, {texts_expr} AS texts))",
        _nested_objects,
    )


def top_level_fields(text: str) -> Column:
    """Return the ``name`` and JSON ``value`` of each top-level field in a document or patch."""
    return _opened(text, flat_json.fields(text), _nested_fields)


def merged_content(writes: str) -> Column:
    """Apply writes in order, setting each ``target`` path to its ``value``.

    A first write with a null target supplies the base document. Without one, the writes are merged into a single
    equivalent patch that leaves the other fields of a stored object unchanged.
    """
    base = f"{writes}[0].value"
    updates = f"slice({writes}, 2, size({writes}))"
    is_unchanged = f"size({writes}) = 1 OR {base} IS NULL"
    is_flat_patch = f"{flat_json.are_plain_names(f'{updates}.target')} AND {flat_json.is_flat(base)}"
    can_merge_in_jvm = (
        f"{writes}[0].target IS NULL AND ({is_unchanged} OR {is_flat_patch})"
    )
    jvm_expr = f"if({is_unchanged}, {base}, {flat_json.patched(base, f'{updates}.target', f'{updates}.value')})"
    return F.coalesce(
        _merged_nested(F.expr(f"if({can_merge_in_jvm}, NULL, {writes})")),
        F.expr(jvm_expr),
    )


def _opened(
    text: str, flat_expr: str, fallback_udf: Callable[[Column], Column]
) -> Column:
    return F.coalesce(
        fallback_udf(F.expr(f"if({flat_json.is_flat(text)}, NULL, {text})")),
        F.expr(flat_expr),
    )


class _Number(str):
    """A JSON number stored as a string to preserve its original formatting."""


class _Decoder(json.JSONDecoder):
    def __init__(self) -> None:
        # ``int`` raises on NaN and Infinity, which are not valid JSON.
        super().__init__(parse_int=_Number, parse_float=_Number, parse_constant=int)

    def __reduce__(self) -> tuple:
        return _Decoder, ()


_DECODER = _Decoder()
_JSON_TYPES = {
    str: "string",
    _Number: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def _replace_lone_surrogates(text: str) -> str:
    return (
        _ESCAPES.sub(lambda match: "\ufffd" if match[1] else match[0], text)
        if "\\u" in text
        else text
    )


def _parse(text: str) -> Any:
    """Parse the leading JSON value of a string that Spark has already validated."""
    return _DECODER.raw_decode(_replace_lone_surrogates(text).lstrip())[0]


def _to_compact_json(value: Any) -> str:
    if type(value) is str:
        return encode_basestring(value)
    if type(value) is dict:
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(name)}:{_to_compact_json(item)}"
                    for name, item in value.items()
                ]
            )
            + "}"
        )
    if type(value) is list:
        return "[" + ",".join([_to_compact_json(item) for item in value]) + "]"
    return _JSON_LITERALS.get(value, value)


def _to_stored_text(value: Any) -> str | None:
    """Convert a value to stored text: strings unquoted, objects as their link, other non-nulls as compact JSON."""
    while type(value) is dict:
        value = next(iter(value.values()), None)
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def _to_stored_fields(fields: dict) -> list[tuple[str, str | None]]:
    return [
        (name, value if isinstance(value, str) else _to_stored_text(value))
        for name, value in fields.items()
    ]


def _apply_patch(document: dict, fields: Iterable[tuple[str, Any]]) -> dict:
    for path, value in fields:
        *parents, name = path.split(".")
        node = document
        for parent in parents:
            if type(node.get(parent)) is not dict:
                node[parent] = {}
            node = node[parent]
        node[name] = value
    return document


def _walk_objects(text: str) -> Iterator[tuple[str, dict]]:
    """Yield the path prefix and fields of the root object and each non-empty nested object, skipping arrays."""
    queue = [("", _parse(text))]
    for prefix, fields in queue:
        if "." in "".join(fields):
            fields = _apply_patch({}, fields.items())
        if not prefix:
            fields.pop("_id", None)
        yield prefix, fields
        if dict in map(type, fields.values()):
            queue += [
                (f"{prefix}{name}.", value)
                for name, value in fields.items()
                if type(value) is dict and value
            ]


def _iter_outermost_fields(
    fields: dict, paths: set[str], prefix: str = ""
) -> Iterator[tuple[str, Any]]:
    for name, value in fields.items():
        path = prefix + name
        yield from (
            [(path, value)]
            if path in paths
            else _iter_outermost_fields(value, paths, f"{path}.")
        )


@arrow_row_udf("map<string, struct<json_type: string, text: string>>")
def _nested_cells(text: str) -> list:
    return [
        (
            prefix + name,
            (
                _JSON_TYPES.get(type(value)),
                value if isinstance(value, str) else _to_stored_text(value),
            ),
        )
        for prefix, fields in _walk_objects(text)
        for name, value in fields.items()
    ]


@arrow_row_udf("array<struct<path: string, texts: map<string, string>>>")
def _nested_objects(text: str) -> list:
    return [
        (prefix[:-1] if prefix else None, _to_stored_fields(fields))
        for prefix, fields in _walk_objects(text)
    ]


@arrow_row_udf("array<struct<name: string, value: string>>")
def _nested_fields(text: str) -> list:
    return [
        (name, _to_compact_json(value))
        for name, value in _parse(text).items()
        if name.split(".")[0] != "_id"
    ]


@arrow_row_udf("string")
def _merged_nested(writes: Sequence[dict]) -> str:
    fields = [
        (write["target"], write["value"] and _parse(write["value"])) for write in writes
    ]
    if fields[0][0] is None:
        return _to_compact_json(_apply_patch(fields[0][1], fields[1:]))
    return _to_compact_json(
        dict(
            _iter_outermost_fields(
                _apply_patch({}, fields), {target for target, _ in fields}
            )
        )
    )


@arrow_row_udf("array<struct<name: string, entries: array<string>>>")
def dump_members(text: str) -> list | None:
    """Return each top-level key of an export file with its array entries, or null if the file is not a JSON object.

    Each entry is a document with its original ``_id`` removed, or null if it is not an object.
    """

    def serialize_entry(value: Any) -> str | None:
        return (
            _to_compact_json({name: v for name, v in value.items() if name != "_id"})
            if type(value) is dict
            else None
        )

    try:
        members = _DECODER.decode(_replace_lone_surrogates(text))
        if type(members) is not dict:
            return None
        return [
            (name, list(map(serialize_entry, v)) if type(v) is list else None)
            for name, v in members.items()
        ]
    except (ValueError, RecursionError):
        return None
