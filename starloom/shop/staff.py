"""Employee reporting hierarchy and team sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns
from starloom.operators.graphs.hierarchy import flatten_hierarchy, roll_up
from starloom.operators.skew import lookup
from starloom.shop.sales import REVENUE, Tables, sales


def build_reporting_hierarchy(employees: DataFrame) -> DataFrame:
    """Build the flattened employee hierarchy, deduplicating employee ids by keeping the lowest ``doc_id``."""
    valid_employees = employees.filter("employee_id IS NOT NULL")
    nodes = valid_employees.groupBy(*to_aliased_columns(node="employee_id")).agg(
        *to_aliased_columns(reports_to="min_by(reports_to, doc_id)")
    )
    managers = valid_employees.selectExpr(
        "CAST(employee_id AS string) AS reports_to", "employee_id AS parent"
    ).distinct()
    return flatten_hierarchy(lookup(nodes, managers, ["reports_to"]))


def team_sales(tables: Tables) -> DataFrame:
    """Return each employee's own revenue, plus team size and revenue including direct and indirect reports."""
    own_revenue = (
        sales(tables)
        .groupBy(*to_aliased_columns(node="employee_id"))
        .agg(*to_aliased_columns(revenue=REVENUE))
    )
    members = build_reporting_hierarchy(tables["employees"]).join(
        own_revenue, "node", "left"
    )
    return roll_up(
        members, {"size": "1L", "revenue": "coalesce(revenue, 0)"}
    ).selectExpr(
        "node AS employee_id",
        "size AS team_size",
        "CAST(own_revenue AS double) AS own_revenue",
        "CAST(revenue AS double) AS team_revenue",
    )
