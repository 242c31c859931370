"""SQL expressions that parse *flat* JSON objects in the JVM, preserving field order and number formatting.

A valid object is flat if all its values are scalars (except for an ``$oid`` in ``_id``) and it contains no escape
sequences or dotted field names. Most documents and nearly all patches are flat.
"""

from __future__ import annotations

from starloom.functions.expressions import literal

_SCALAR = r'"[^"\\]*+"|[-+.\w]++'
_OBJECT_ID = r'"_id"\s*:\s*\{\s*"\$oid"\s*:\s*"\w*+"\s*\}'
_FLAT_OBJECT = literal(
    rf'\A\s*\{{(?:\s*(?:"[^"\\.]*+"\s*:\s*(?:{_SCALAR})|{_OBJECT_ID})\s*,?)*+\s*\}}\s*\z'
)
_FIELD = literal(rf'"([^"]*+)"\s*:\s*({_SCALAR}|\{{[^}}]*+\}})')
_PLAIN_NAMES = literal(r'\A[^"\\.\x00-\x1F]*+\z')


def is_flat(text: str) -> str:
    return f"{text} RLIKE {_FLAT_OBJECT}"


def are_plain_names(names: str) -> str:
    """Check that no field name in an array contains a dot or requires JSON escaping."""
    return f"array_join({names}, '') RLIKE {_PLAIN_NAMES}"


def fields(text: str, value_expr: str = "value") -> str:
    """Return an array of each field's ``name`` and ``value_expr`` applied to its JSON ``value``, excluding ``_id``."""
    pairs = f"zip_with({_extract_names(text)}, {_extract_values(text)}, (name, value) -> struct(name, {value_expr} AS value))"
    return f"filter({pairs}, field -> field.name != '_id')"


def json_type(value: str) -> str:
    return f"""CASE left({value}, 1) WHEN '"' THEN 'string' WHEN 'n' THEN NULL
                                     WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def stored_text(value: str) -> str:
    return f"""if({value} = 'null', NULL, btrim({value}, '"'))"""


def patched(text: str, names: str, values: str) -> str:
    """Patch a flat object by setting the plain field ``names`` to the JSON ``values``. New fields are appended."""
    base = f"map_from_arrays({_extract_names(text)}, {_extract_values(text)})"
    updates = f"map_from_arrays({names}, {values})"
    members = f"""map_zip_with({base}, {updates}, (name, old, new) -> concat('"', name, '":', coalesce(new, old)))"""
    return f"concat('{{', array_join(map_values({members}), ','), '}}')"


def _extract_names(text: str) -> str:
    return f"regexp_extract_all({text}, {_FIELD}, 1)"


def _extract_values(text: str) -> str:
    return f"regexp_extract_all({text}, {_FIELD}, 2)"
