"""Exact decimal arithmetic for money, so totals do not depend on the order in which partitions are aggregated."""

from __future__ import annotations


def round_to_cents(amount: str) -> str:
    """Cast an amount to a decimal rounded to cents."""
    return f"CAST({amount} AS decimal(36, 2))"


def line_amount(quantity: str, unit_price: str) -> str:
    return f"({quantity} * {round_to_cents(unit_price)})"


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"
