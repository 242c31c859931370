"""Find source tables with similar column names across catalogs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starloom.operators.frames import (
    with_columns_no_pushdown,
    to_aliased_columns,
    union_all,
)
from starloom.operators.matching.catalog import TABLE_KEY, source_columns
from starloom.operators.skew import fan_out_join, lookup, get_shuffle_partitions
from starloom.runtime import materialize, repartition_small_scan

_SKETCH_WORDS = 4
_BUCKET_ROWS_PER_TASK = 500_000


def find_similar_tables(
    columns: DataFrame,
    threshold: float = 0.7,
    miss_rate: float = 0.005,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Match each source table to one in another catalog with column name Jaccard similarity of at least ``threshold``.

    Tables are grouped by *column set*, and a set found in two catalogs is an exact match. The rest are bucketed with
    MinHash LSH, using enough bands that the false negative rate at the threshold is at most ``miss_rate``. Raising
    ``hashes_per_band`` requires more bands but produces fewer false positives, which suits very large inputs.

    Each set is first compared only to the sets with the first and last table in its buckets, which resolves clusters
    of near-duplicates in linear time. Only sets that remain unmatched are compared to the rest of their buckets.

    Common column names make most candidate pairs false positives, and their count is quadratic in the number of sets.
    A bitmap sketch filters them as they are generated, so they are never stored. It never rejects a true match.
    """
    names_expr = "sort_array(collect_set(lower(column_name)))"
    tables = (
        repartition_small_scan(source_columns(columns), *TABLE_KEY)
        .groupBy(*TABLE_KEY)
        .agg(*to_aliased_columns(names=names_expr))
    )
    table_id = "struct(catalog_id, table_name)"
    # If any table with a given column set is in another catalog, then the first or the last one is.
    column_sets = materialize(
        tables.groupBy("names").agg(
            *to_aliased_columns(first=f"min({table_id})", last=f"max({table_id})")
        )
    )
    spans_catalogs = "first.catalog_id != last.catalog_id"
    exact_matches = column_sets.filter(spans_catalogs).selectExpr(
        "first", "names", "struct(1D AS similarity, first, last) AS partner"
    )

    num_bands = (
        1
        if threshold >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - threshold**hashes_per_band))
    )
    num_partitions = max(
        get_shuffle_partitions(column_sets),
        math.ceil(column_sets.count() * num_bands / _BUCKET_ROWS_PER_TASK),
    )
    signatures = materialize(
        _compute_signatures(
            repartition_small_scan(column_sets, "first"), num_bands, hashes_per_band
        )
    )
    probes = signatures.filter(f"NOT {spans_catalogs}")
    index = _explode_buckets(signatures, num_partitions).selectExpr(
        "bucket", "struct(first, last, sketch) AS other"
    )
    bucket_bounds = index.groupBy("bucket").agg(
        *to_aliased_columns(ends="array(min(other), max_by(other, other.last))")
    )
    representatives = bucket_bounds.selectExpr(
        "bucket", "explode(array_distinct(ends)) AS other"
    ).hint("merge")
    first_pass_candidates = lookup(
        _explode_buckets(probes, num_partitions), representatives, ["bucket"], "inner"
    )
    first_pass_matches = materialize(
        _find_best_matches(first_pass_candidates, column_sets, threshold)
    )
    unmatched = _explode_buckets(
        probes.join(first_pass_matches, "first", "left_anti"), num_partitions
    )
    second_pass_matches = _find_best_matches(
        fan_out_join(unmatched, index, ["bucket"]), column_sets, threshold
    )

    partner_expr = (
        "if(partner.first.catalog_id = catalog_id, partner.last, partner.first)"
    )
    return lookup(
        tables,
        union_all([exact_matches, first_pass_matches, second_pass_matches]).hint(
            "merge"
        ),
        ["names"],
        "inner",
    ).selectExpr(
        *TABLE_KEY,
        f"{partner_expr}.catalog_id AS partner_catalog_id",
        f"{partner_expr}.table_name AS partner_table",
        "partner.similarity",
    )


def _compute_signatures(
    column_sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute each column set's LSH ``buckets`` and ``sketch`` (its size and a bitmap where each name flips a bit)."""
    min_hashes = (
        f"array_min(transform(names, name -> xxhash64(band, {n}, name)))"
        for n in range(hashes_per_band)
    )
    buckets = f"transform(sequence(1, {num_bands}), band -> xxhash64({', '.join(min_hashes)}))"
    word_index = f"pmod(shiftright(hash(name), 6), {_SKETCH_WORDS})"
    bit_mask = "shiftleft(1L, pmod(hash(name), 64))"
    bitmap_words = (
        f"aggregate(names, 0L, (bits, name) -> bits ^ if({word_index} = {n}, {bit_mask}, 0L)) AS bits_{n}"
        for n in range(_SKETCH_WORDS)
    )
    sketch = f"struct(size(names) AS width, {', '.join(bitmap_words)})"
    return column_sets.selectExpr(
        "first", "last", f"{sketch} AS sketch", f"{buckets} AS buckets"
    )


def _explode_buckets(signatures: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per column set and bucket, identifying each set by its first table instead of its names."""
    return signatures.repartition(num_partitions, "first").selectExpr(
        "first", "last", "sketch", "explode(buckets) AS bucket"
    )


def _similarity_prefilter_expr(threshold: float, left: str, right: str) -> str:
    """Build a predicate that tests, from their sketches, whether two column sets could reach ``threshold``.

    The Hamming distance between the bitmaps is a lower bound on the number of names found in only one set.
    """
    hamming_distance = " + ".join(
        f"bit_count({left}.bits_{n} ^ {right}.bits_{n})" for n in range(_SKETCH_WORDS)
    )
    return f"{hamming_distance} <= ({left}.width + {right}.width) * {(1 - threshold) / (1 + threshold)}D + 1e-6D"


def _find_best_matches(
    candidates: DataFrame, column_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each column set's best match, scoring each prefiltered pair once even if it shares several buckets."""
    is_cross_catalog = "other.first.catalog_id != first.catalog_id OR other.last.catalog_id != first.catalog_id"
    prefiltered = candidates.filter(
        f"{_similarity_prefilter_expr(threshold, 'sketch', 'other.sketch')} AND ({is_cross_catalog})"
    )
    pairs = prefiltered.selectExpr(
        "first", "struct(other.first, other.last) AS other"
    ).distinct()
    # Name arrays are much larger in memory than on disk, so force sort-merge joins to avoid broadcasting them.
    other_sets = column_sets.selectExpr(
        "struct(first, last) AS other", "names AS other_names"
    ).hint("merge")
    pairs_with_names = lookup(pairs, other_sets, ["other"], "inner").join(
        column_sets.hint("merge"), "first"
    )
    similarity = "size(array_intersect(names, other_names)) / size(array_union(names, other_names))"
    return (
        with_columns_no_pushdown(pairs_with_names, similarity=similarity)
        .filter(f"similarity >= {threshold}D")
        .groupBy("first", "names")
        .agg(
            *to_aliased_columns(
                partner="max(struct(similarity, other.first, other.last))"
            )
        )
    )
