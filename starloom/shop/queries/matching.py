"""Schema matching and foreign-key analysis over all catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import with_columns
from starloom.operators.matching import (
    catalog,
    key_prediction,
    lineage,
    loading,
    proposals,
    similarity,
    stars,
)
from starloom.operators.matching.catalog import STAR_KEY, TARGET_KEY
from starloom.plans.matched_stars import load_matched_stars
from starloom.plans.matching import match_catalogs
from starloom.runtime import materialize, new_scratch_path
from starloom.shop.data import ShopData

# Hold out every Nth catalog from training so predictions can be evaluated on unseen keys.
_HOLDOUT_MODULUS = 5


def _read_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = ShopData(spark, data_dir)
    return data.catalog_columns(), data.catalog_foreign_keys()


def match_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the source-to-target mapping for each star schema's fact and dimension tables."""
    columns, foreign_keys = _read_catalogs(spark, data_dir)
    mapping = match_catalogs(
        columns, columns, foreign_keys, new_scratch_path(spark, "matching")
    )
    return mapping.drop("shared_columns", "is_fact")


def match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema's fact source and measures, along with the best-matching candidate table."""
    columns = ShopData(spark, data_dir).catalog_columns()
    fact_tables = stars.get_target_tables(columns).filter("table_role = 'fact'")
    return fact_tables.join(
        stars.match_fact(stars.overlaps(columns)), TARGET_KEY, "left"
    ).selectExpr(
        *STAR_KEY,
        "target_table AS fact_table",
        "source_table",
        "array_join(measures, ',') AS measures",
        "coalesce(candidates, 0) AS candidates",
        "best_table",
    )


def score_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the source tables that share a column name with each dimension."""
    scores = stars.score_dimensions(
        stars.overlaps(ShopData(spark, data_dir).catalog_columns())
    )
    return scores.selectExpr(
        *TARGET_KEY,
        "source_table",
        "score",
        "array_join(shared_columns, ',') AS shared_columns",
        "score_rank",
    )


def reachable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables reachable through foreign keys from each fact source, with their depth."""
    reachable = stars.add_reachable_tables(
        stars.aggregate_star_inputs(*_read_catalogs(spark, data_dir))
    )
    return reachable.selectExpr(*STAR_KEY, "explode(depths) AS (table_name, depth)")


def assign_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's primary source and its rank. A rank above 1 means better matches were already taken."""
    return stars.run_matching_steps(*_read_catalogs(spark, data_dir)).selectExpr(
        *STAR_KEY, "inline(mains)"
    )


def fact_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest join path from each fact source to each dimension's primary source table."""
    paths = stars.StarMatch(*_read_catalogs(spark, data_dir)).join_paths
    return paths.selectExpr(
        *TARGET_KEY,
        "source_table",
        "depth AS hops",
        "array_join(path, '>') AS join_path",
    )


def map_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source of each dimension column, or the reason it is unmapped."""
    match = stars.StarMatch(*_read_catalogs(spark, data_dir))
    return lineage.map_target_columns(match.columns, match.dimension_sources).drop(
        "column_ord"
    )


def suggest_column_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similarly named source column for each dimension column with no exact match."""
    return lineage.suggest_column_matches(ShopData(spark, data_dir).catalog_columns())


def propose_star_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose natural keys, join types and a date column for each star schema."""
    return proposals.propose_star_definition(
        stars.StarMatch(*_read_catalogs(spark, data_dir))
    )


def build_matched_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each matched dimension, with surrogate keys, from the catalogs' source rows using only the mapping."""
    match = stars.StarMatch(*_read_catalogs(spark, data_dir))
    source_rows = materialize(
        loading.map_cells_to_columns(
            ShopData(spark, data_dir).catalog_rows(), match.columns
        )
    )
    return loading.load_matched_dimensions(source_rows, match)


def load_matched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each star schema from its proposed definition. Return each source fact's natural keys, time and measures."""
    source_rows = ShopData(spark, data_dir).catalog_rows()
    extract_df = load_matched_stars(
        *_read_catalogs(spark, data_dir), source_rows, new_scratch_path(spark, "stars")
    )
    formatted_df = with_columns(
        extract_df, measures="array_join(map_values(measures), ',', '')"
    )
    return formatted_df.withColumnRenamed("measures", "measure_values")


def related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that each table references or is referenced by through a foreign key."""
    return catalog.get_related_tables(ShopData(spark, data_dir).catalog_foreign_keys())


def join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join columns of each foreign key, in both directions."""
    keys = catalog.get_join_keys(ShopData(spark, data_dir).catalog_foreign_keys())
    return with_columns(
        keys,
        left_columns="array_join(left_columns, ',')",
        right_columns="array_join(right_columns, ',')",
    )


def catalog_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the source tables' foreign-key graph."""
    components = catalog.find_catalog_components(*_read_catalogs(spark, data_dir))
    return components.select(*catalog.TABLE_KEY, "component", "component_size")


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load order of the source tables and any dependency cycles that block loading."""
    return catalog.compute_table_load_order(*_read_catalogs(spark, data_dir))


def similar_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source table, find a similar table in another catalog whose mapping could be reused."""
    return similarity.find_similar_tables(ShopData(spark, data_dir).catalog_columns())


def predict_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict foreign keys for holdout catalogs and for catalogs that declare none."""
    columns, foreign_keys = _read_catalogs(spark, data_dir)
    training_ids = (
        foreign_keys.filter(f"catalog_id % {_HOLDOUT_MODULUS} != 0")
        .select("catalog_id")
        .distinct()
    )
    training_df, scoring_df = (
        columns.join(training_ids, "catalog_id", how)
        for how in ("left_semi", "left_anti")
    )
    return key_prediction.predict_foreign_keys(
        training_df, scoring_df, foreign_keys, new_scratch_path(spark, "key-model")
    )
