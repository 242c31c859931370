"""The daily calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import quoted
from starloom.model import TableSchema

DateRange = tuple[date, date]

_DAY_NAME = "element_at(split('Monday Tuesday Wednesday Thursday Friday Saturday Sunday', ' '), weekday(date) + 1)"

# Each attribute's declared type and the SQL expression that derives it. Weeks are ISO weeks and Monday is day 0.
_ATTRIBUTES = {
    "date": ("date", "date"),
    "date_text": ("varchar(20)", "CAST(date AS string)"),
    "year": ("int", "year(date)"),
    "year_text": ("varchar(13)", "format_string('%04d', year(date))"),
    "quarter": ("int", "quarter(date)"),
    "quarter_name": ("varchar(20)", "concat('Q', quarter(date))"),
    "month": ("int", "month(date)"),
    "month_name": (
        "varchar(13)",
        "date_format(make_date(2000, month(date), 15), 'MMMM')",
    ),
    "month_abbr": ("varchar(13)", "monthname(date)"),
    "day_of_month": ("int", "day(date)"),
    "day_of_month_text": ("varchar(13)", "format_string('%02d', day(date))"),
    "week_of_year": ("int", "weekofyear(date)"),
    "week_of_year_text": ("varchar(13)", "format_string('%02d', weekofyear(date))"),
    "day_of_week": ("int", "weekday(date)"),
    "day_name": ("varchar(13)", _DAY_NAME),
    "day_abbr": ("varchar(13)", "dayname(date)"),
}


def calendar_schema(name: str, surrogate_key: str = "sk_time") -> TableSchema:
    return TableSchema(
        name,
        {
            surrogate_key: "bigint",
            **{column: data_type for column, (data_type, _) in _ATTRIBUTES.items()},
        },
    )


def build_calendar(
    spark: SparkSession, date_range: DateRange | None, surrogate_key: str = "sk_time"
) -> DataFrame:
    """Return one row per day in the inclusive ``date_range``, keyed from 1, or no rows if the range is None."""
    start_date, num_days = (
        (date_range[0], (date_range[1] - date_range[0]).days + 1)
        if date_range
        else (date.min, 0)
    )
    if date_range and num_days < 1:
        raise ValueError(
            f"the calendar would end on {date_range[1]}, before it starts on {date_range[0]}"
        )
    dates = spark.range(num_days, numPartitions=1).selectExpr(
        f"id + 1 AS {quoted(surrogate_key)}",
        f"date_add(DATE '{start_date.isoformat()}', CAST(id AS int)) AS date",
    )
    return dates.selectExpr(
        quoted(surrogate_key),
        *(f"{expr} AS {name}" for name, (_, expr) in _ATTRIBUTES.items()),
    )


def get_covering_date_range(
    rows: DataFrame, column: str, min_range: DateRange | None = None
) -> DateRange | None:
    """Return the smallest date range that covers ``min_range`` and every date in ``column``."""
    date_expr = f"CAST({quoted(column)} AS date)"
    bounds = [
        bound
        for bound in (
            *rows.selectExpr(f"min({date_expr})", f"max({date_expr})").first(),
            *(min_range or ()),
        )
        if bound
    ]
    return (min(bounds), max(bounds)) if bounds else None
