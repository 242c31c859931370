"""Sales reports. ``tables`` maps collection names to landing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.expressions import date_literal
from starloom.functions.money import line_amount, total
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import null_safe_join, lookup
from starloom.operators.warehouse.dimensions import deduplicate_by_natural_key
from starloom.operators.warehouse.facts import extract_fact
from starloom.plans.warehouse import Warehouse
from starloom.runtime import materialize, measure
from starloom.shop.model import DIM_OFFICE, DIM_PRODUCT, SALES_MAPPING, SALES_STAR, SHOP

Tables = Mapping[str, DataFrame]

LINE_AMOUNT = line_amount("quantity", "price_one")
UNITS = total("quantity")
REVENUE = total(LINE_AMOUNT)

_BUYER_SKETCH_SIZE_LOG2 = 14


def order_lines(tables: Tables) -> DataFrame:
    """Return the fact extract for the sales star schema."""
    return extract_fact(tables, SALES_STAR, SALES_MAPPING, SHOP.foreign_keys)


def sales(tables: Tables) -> DataFrame:
    """Return the extracted order lines that qualify for the fact table: those with a date and a known product."""
    dated_lines = order_lines(tables).filter("order_date IS NOT NULL")
    return lookup(
        dated_lines,
        tables["products"].select("product_id").distinct(),
        ["product_id"],
        "left_semi",
    )


def _get_product_lines(tables: Tables) -> DataFrame:
    return deduplicate_by_natural_key(tables["products"], DIM_PRODUCT).select(
        "product_id", "product_line"
    )


def sales_by_country_line_year(warehouse: Warehouse) -> DataFrame:
    """Aggregate the fact table's row count, units and revenue by office country, product line and year."""
    return (
        warehouse.facts_with(
            {
                "dim_office": ["country"],
                "dim_time": ["year"],
                "dim_product": ["product_line"],
            }
        )
        .groupBy("country", "product_line", "year")
        .agg(
            *to_aliased_columns(
                fact_rows="count(*)", units=UNITS, revenue=f"CAST({REVENUE} AS double)"
            )
        )
    )


def sales_rollup(tables: Tables) -> DataFrame:
    """Return sales and exact distinct buyer counts at each level of the office hierarchy, per year and overall.

    Sales are pre-aggregated by office, year and client, so the eight grouping sets expand only the aggregated rows.
    """
    grouped_sales = sales(tables).groupBy(
        "office_id", "client_id", *to_aliased_columns(year="year(order_date)")
    )
    offices = deduplicate_by_natural_key(tables["offices"], DIM_OFFICE).selectExpr(
        "CAST(office_id AS bigint)", "territory", "country"
    )
    office_sales = lookup(
        grouped_sales.agg(*to_aliased_columns(units=UNITS, revenue=REVENUE)),
        offices,
        ["office_id"],
    )
    hierarchy = ["territory", "country", "office_id"]
    grouping_sets = [
        [*hierarchy[:depth], *period]
        for depth in range(len(hierarchy) + 1)
        for period in (["year"], [])
    ]
    level = """CASE WHEN grouping(office_id) = 0 THEN 'office' WHEN grouping(country) = 0 THEN 'country'
                    WHEN grouping(territory) = 0 THEN 'territory' ELSE 'all' END"""
    measures = {
        "buyers": "count(DISTINCT client_id)",
        "units": "sum(units)",
        "revenue": "CAST(sum(revenue) AS double)",
    }
    return (
        office_sales.groupingSets(grouping_sets, *hierarchy, "year")
        .agg(*to_aliased_columns(geo_level=level, **measures))
        .select("geo_level", *hierarchy, "year", *measures)
    )


def top_products_per_line(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per product line and quarter.

    Each task keeps only its local top N per group before the shuffle.
    """
    dated_lines = order_lines(tables).filter("order_date IS NOT NULL")
    quarter_cols = to_aliased_columns(
        year="year(order_date)", quarter="quarter(order_date)"
    )
    revenues = dated_lines.groupBy(*quarter_cols, "product_id").agg(
        *to_aliased_columns(revenue=REVENUE)
    )
    product_sales = materialize(
        lookup(revenues, _get_product_lines(tables), ["product_id"], "inner")
    )
    group_cols = ["year", "quarter", "product_line"]
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY revenue DESC, product_id)"
    top_products = with_columns(product_sales, place=rank_expr).filter(
        f"place <= {top_n}"
    )
    totals = product_sales.groupBy(*group_cols).agg(
        *to_aliased_columns(whole="sum(revenue)")
    )
    return null_safe_join(top_products, totals, group_cols, "inner").selectExpr(
        *group_cols,
        "place",
        "product_id",
        "CAST(revenue AS double) AS revenue",
        "try_divide(CAST(revenue AS double), CAST(whole AS double)) AS share",
    )


def rep_monthly_trend(tables: Tables) -> DataFrame:
    """Return monthly revenue per sales rep, with year-to-date and prior-year figures.

    Covers every month from the first sale to the last across all reps, filling gaps with zero.
    """
    rep_sales = (
        sales(tables)
        .groupBy(
            "employee_id", *to_aliased_columns(order_month="trunc(order_date, 'MM')")
        )
        .agg(*to_aliased_columns(revenue=REVENUE))
        .groupBy("employee_id")
        .agg(
            *to_aliased_columns(
                months="map_from_entries(collect_list(struct(order_month, revenue)))"
            )
        )
    )
    rep_sales, bounds = measure(
        rep_sales,
        first="min(array_min(map_keys(months)))",
        last="max(array_max(map_keys(months)))",
    )
    start = date_literal(bounds["first"])
    end = date_literal(bounds["last"])
    prior_year = "add_months(order_month, -12)"
    ytd_months = "map_filter(months, (month, amount) -> month BETWEEN trunc(order_month, 'YEAR') AND order_month)"
    ytd_revenue = f"aggregate(map_values({ytd_months}), CAST(0 AS decimal(38, 2)), (so_far, amount) -> so_far + amount)"
    return rep_sales.selectExpr(
        "*", f"explode(sequence({start}, {end}, INTERVAL 1 MONTH)) AS order_month"
    ).selectExpr(
        "employee_id",
        "order_month",
        "CAST(coalesce(months[order_month], 0) AS double) AS revenue",
        f"CAST({ytd_revenue} AS double) AS year_to_date",
        f"CAST(if({prior_year} >= {start}, coalesce(months[{prior_year}], 0), NULL) AS double) AS year_before",
    )


def monthly_buyer_sketches(tables: Tables) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of buyers (at most 16 KiB) per product line and month."""
    dated_lines = order_lines(tables).filter("order_date IS NOT NULL")
    return (
        lookup(dated_lines, _get_product_lines(tables), ["product_id"], "inner")
        .groupBy("product_line", *to_aliased_columns(month="trunc(order_date, 'MM')"))
        .agg(
            *to_aliased_columns(
                sale_count="count(*)",
                buyers=f"hll_sketch_agg(client_id, {_BUYER_SKETCH_SIZE_LOG2})",
            )
        )
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate each product line's distinct buyers per month, per year and overall."""
    periods = "array(format_string('%04d-%02d', year(month), month(month)), format_string('%04d', year(month)), 'all')"
    return (
        sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("product_line", "period")
        .agg(
            *to_aliased_columns(
                sale_count="sum(sale_count)",
                buyers_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def reconcile_order_lines(tables: Tables) -> DataFrame:
    """Return each order line's row counts in the extract and the fact table, and the stage that drops it, if any.

    Counts propagate along the join chain from offices to order lines, so duplicate keys multiply the counts without
    causing join fan-out. ``stage`` is the number of successful joins on the line's longest matching path.
    """

    def propagate_counts(
        df: DataFrame, parent_counts: DataFrame, join_key: str, key: str, **aggs: str
    ) -> DataFrame:
        joined = lookup(
            df, parent_counts.withColumnRenamed("key", join_key), [join_key]
        )
        agg_cols = to_aliased_columns(
            paths=total("paths"), stage="coalesce(max(stage), 0) + 1", **aggs
        )
        return joined.groupBy(*to_aliased_columns(key=key)).agg(*agg_cols)

    offices = (
        tables["offices"]
        .groupBy(*to_aliased_columns(key="office_id"))
        .agg(*to_aliased_columns(paths="count(*)", stage="1"))
    )
    reps = propagate_counts(tables["employees"], offices, "office_id", "employee_id")
    clients = propagate_counts(
        tables["clients"], reps, "sales_rep_employee_id", "client_id"
    )
    dated_path_count = total("if(order_date IS NULL, 0, paths)")
    orders = propagate_counts(
        tables["orders"], clients, "client_id", "order_id", dated=dated_path_count
    )
    products = (
        tables["products"].selectExpr("product_id", "true AS is_known").distinct()
    )

    lines = lookup(
        tables["orderdetails"],
        orders.withColumnRenamed("key", "order_id"),
        ["order_id"],
    )
    line_counts = with_columns(
        lookup(lines, products, ["product_id"]),
        extracted="coalesce(paths, 0)",
        loaded="if(is_known, coalesce(dated, 0), 0)",
    )
    drop_reason = "array('no_order', 'no_client', 'no_sales_rep', 'no_office', 'no_date')[coalesce(stage, 0)]"
    status = f"""CASE WHEN loaded > 1 THEN 'multiplied' WHEN loaded = 1 THEN 'loaded'
                    WHEN dated > 0 THEN 'no_product' ELSE {drop_reason} END"""
    return line_counts.selectExpr("doc_id", "extracted", "loaded", f"{status} AS fate")
