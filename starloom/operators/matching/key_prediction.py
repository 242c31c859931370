"""Predict which columns reference which tables, using declared foreign keys as training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal
from starloom.operators.analytics.models import predict_probability, train_classifier
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.matching.catalog import TABLE_KEY, source_columns
from starloom.operators.skew import fan_out_join, get_shuffle_partitions
from starloom.runtime import materialize

_CHILD_COLUMN_KEY = ["catalog_id", "child_table", "child_column"]
CANDIDATE_COLUMNS = [*_CHILD_COLUMN_KEY, "parent_table"]

_LOOKS_LIKE_KEY = "try_element_at(column_words, -1) IN ('id', 'no', 'ref', 'key', 'fk', 'code', 'number')"
_MENTIONS_PARENT = "array_contains(parent_words, try_element_at(column_words, -2))"
# Words in both table names are naming conventions. Any other unmatched word indicates a copy or a different entity.
_MENTIONS_ALL_PARENT_WORDS = (
    "size(array_except(parent_words, concat(column_words, child_words))) = 0"
)
_FEATURES = [
    _LOOKS_LIKE_KEY,
    _MENTIONS_PARENT,
    f"{_LOOKS_LIKE_KEY} AND {_MENTIONS_PARENT}",
    f"{_LOOKS_LIKE_KEY} AND {_MENTIONS_PARENT} AND {_MENTIONS_ALL_PARENT_WORDS}",
    "column_words = key_words",
    "size(key_words) > 1 AND size(array_except(key_words, column_words)) = 0",
    "arrays_overlap(column_words, parent_words)",
    "arrays_overlap(column_words, child_words)",
]


def _tokenize_name_expr(name: str) -> str:
    delimiter_pattern = literal(r"[^\p{L}\p{N}]+|(?<=\p{Ll})(?=\p{Lu})")
    return f"array_remove(split(lower(regexp_replace({name}, {delimiter_pattern}, ' ')), ' '), '')"


def key_candidates(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return candidate foreign keys, with a ``declared`` flag for those that already exist.

    Every column except a table's first is paired with each other table whose first column has the same data type.
    """
    sources = materialize(
        with_columns(
            source_columns(columns).repartition(
                get_shuffle_partitions(columns), *TABLE_KEY
            ),
            table_words=_tokenize_name_expr("table_name"),
            column_words=_tokenize_name_expr("column_name"),
        )
    )
    join_keys = ["catalog_id", "data_type"]
    children = sources.filter("column_ord > 1").selectExpr(
        *join_keys,
        "table_name AS child_table",
        "column_name AS child_column",
        "table_words AS child_words",
        "column_words",
    )
    parents = sources.filter("column_ord = 1").selectExpr(
        *join_keys,
        "table_name AS parent_table",
        "table_words AS parent_words",
        "column_words AS key_words",
    )
    # Join the declared keys before pairing columns to avoid shuffling the much larger set of pairs.
    declared = (
        foreign_keys.filter("key_ord = 1")
        .groupBy(*_CHILD_COLUMN_KEY)
        .agg(*to_aliased_columns(referenced="collect_set(parent_table)"))
    )
    labelled = children.join(declared.hint("merge"), _CHILD_COLUMN_KEY, "left")
    candidates = fan_out_join(labelled, parents, join_keys).filter(
        "child_table != parent_table"
    )
    return with_columns(
        candidates, declared="array_contains(referenced, parent_table) IS TRUE"
    ).drop("referenced")


def predict_foreign_keys(
    training_columns: DataFrame,
    scoring_columns: DataFrame,
    foreign_keys: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Predict the ``probability`` of each candidate foreign key in ``scoring_columns`` from name features only.

    The model is trained on ``training_columns``, which should come from catalogs that declare their foreign keys.
    """
    model = train_classifier(
        key_candidates(training_columns, foreign_keys), _FEATURES, "declared", model_dir
    )
    candidates = key_candidates(scoring_columns, foreign_keys)
    return predict_probability(candidates, _FEATURES, model).select(
        *CANDIDATE_COLUMNS, "declared", "probability"
    )
