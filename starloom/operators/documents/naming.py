"""Derive safe, unique column names from arbitrary field names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal
from starloom.operators.frames import with_columns

# Replaced with an underscore: anything but letters, numbers and underscores, and the position before a leading digit.
_UNSAFE_NAME_PATTERN = literal(r"[^\p{L}\p{N}_]|^(?=\p{Nd})")
_REPEATED_SUFFIX_PATTERN = literal(r"(_\d+)\1*\z")


def sanitize_fields(fields_df: DataFrame) -> DataFrame:
    """Add a ``column_name`` that is a safe identifier and case-insensitively unique among the field's siblings.

    When sanitized names collide, a field that needed no sanitizing ranks first and keeps the name. The n-th field gets
    ``_n`` appended until its name is unique. Names depend only on the set of fields, not on their arrival order.
    """
    sanitized_df = with_columns(
        fields_df, cleaned=f"regexp_replace(name, {_UNSAFE_NAME_PATTERN}, '_')"
    )
    collision_window = (
        "PARTITION BY collection, parent, lower(cleaned) ORDER BY cleaned != name, name"
    )
    ranked_df = with_columns(
        sanitized_df,
        suffix=f"nullif(concat('_', row_number() OVER ({collision_window})), '_1')",
    )

    # A suffixed name can only collide with names that differ from it by repetitions of that suffix.
    stem_expr = f"regexp_replace(concat_ws('', lower(cleaned), suffix), {_REPEATED_SUFFIX_PATTERN}, '$1')"
    stem_window = f"PARTITION BY collection, parent, {stem_expr}"
    collisions_df = with_columns(
        ranked_df,
        taken=f"collect_list(if(suffix IS NULL, lower(cleaned), NULL)) OVER ({stem_window})",
        queue=f"collect_list(concat(lower(cleaned), suffix)) OVER ({stem_window} ORDER BY lower(cleaned))",
    )
    candidates_expr = (
        "transform(sequence(0, size(used)), n -> concat(wanted, repeat(suffix, n)))"
    )
    reserve_name_expr = (
        f"concat(used, slice(array_except({candidates_expr}, used), 1, 1))"
    )
    unique_name_expr = f"element_at(aggregate(queue, CAST(taken AS array<string>), (used, wanted) -> {reserve_name_expr}), -1)"
    suffixed_name_expr = (
        f"concat(cleaned, substring({unique_name_expr}, length(lower(cleaned)) + 1))"
    )
    return with_columns(
        collisions_df, column_name=f"if(suffix IS NULL, cleaned, {suffixed_name_expr})"
    ).drop("cleaned", "suffix", "taken", "queue")
