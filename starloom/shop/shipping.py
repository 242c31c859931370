"""Predict which orders will ship after their required date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.values import micros_between
from starloom.operators.analytics.models import predict_probability, train_classifier

_MICROS_PER_DAY = 86_400_000_000
_LEAD_DAYS = f"greatest(round({micros_between('order_date', 'required_date')} / {_MICROS_PER_DAY}), 0)"

# To avoid data leakage, use only features known at order time: lead time, weekday and year-end seasonality.
_FEATURES = [
    _LEAD_DAYS,
    f"log1p({_LEAD_DAYS})",
    *(f"weekday(order_date) = {day}" for day in range(1, 7)),
    *(f"month(order_date) = {month}" for month in (11, 12)),
]


def predict_late_shipment(orders: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on shipped orders placed before ``cutoff`` and predict a ``probability`` for orders on or after it."""
    dated_orders = orders.filter("order_date IS NOT NULL AND required_date IS NOT NULL")
    labelled = dated_orders.selectExpr("*", "shipped_date > required_date AS was_late")
    before_cutoff = f"order_date < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    model = train_classifier(
        labelled.filter(f"{before_cutoff} AND was_late IS NOT NULL"),
        _FEATURES,
        "was_late",
        model_dir,
    )
    predictions = predict_probability(
        labelled.filter(f"NOT {before_cutoff}"), _FEATURES, model
    )
    return predictions.select("doc_id", "order_id", "was_late", "probability")
