"""Volume, lag and hot-key metrics for a change log. All metrics expect deduplicated, accepted changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.values import epoch_micros
from starloom.operators.changes.decoding import DOCUMENT_KEY
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import lookup
from starloom.runtime import materialize

_KIND_COUNTS = {
    "upserts": "count_if(kind = 'upsert')",
    "patches": "count_if(kind = 'patch')",
    "deletes": "count_if(kind = 'delete')",
}
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def _with_lag(changes: DataFrame) -> DataFrame:
    timestamped = changes.filter("source_time IS NOT NULL")
    # The difference between two valid timestamps in microseconds can overflow a 64-bit integer.
    lag_micros = f"CAST({epoch_micros('msg_time')} AS decimal(20)) - {epoch_micros('source_time')}"
    return with_columns(timestamped, lag_ms=f"({lag_micros}) div 1000")


def partition_volumes(changes: DataFrame) -> DataFrame:
    """Return change counts, document counts and offset ranges per collection, topic and partition."""
    return changes.groupBy("collection", "topic", "partition_id").agg(
        *to_aliased_columns(
            **_KIND_COUNTS,
            documents="count(DISTINCT doc_id)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
        )
    )


def hourly_rates(changes: DataFrame, late_threshold_ms: int) -> DataFrame:
    """Aggregate change counts and capture lag per collection and event-time hour, including late arrivals."""
    event_hour = "timestampadd(HOUR, hour(source_time), CAST(CAST(source_time AS date) AS timestamp_ntz))"
    return (
        _with_lag(changes)
        .groupBy("collection", *to_aliased_columns(hour_start=event_hour))
        .agg(
            *to_aliased_columns(
                **_KIND_COUNTS,
                late_changes=f"count_if(lag_ms > {late_threshold_ms})",
                max_lag_ms="max(lag_ms)",
            )
        )
    )


def combine_rates(rates: DataFrame) -> DataFrame:
    """Merge ``hourly_rates`` results computed over disjoint sets of changes."""
    sums = {name: f"sum({name})" for name in [*_KIND_COUNTS, "late_changes"]}
    return rates.groupBy("collection", "hour_start").agg(
        *to_aliased_columns(**sums, max_lag_ms="max(max_lag_ms)")
    )


def capture_lag(changes: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the lag from event time to arrival, using mergeable, bounded-size sketches."""
    percentiles = f"percentile_approx(CAST(lag_ms AS double), array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    estimates = {
        name: f"{percentiles}[{i}]"
        for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
    }
    return (
        _with_lag(changes)
        .groupBy(
            "collection", *to_aliased_columns(arrival_date="CAST(msg_time AS date)")
        )
        .agg(*to_aliased_columns(changes="count(*)", max_ms="max(lag_ms)", **estimates))
    )


def hot_documents(changes: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return documents with at least ``min_fraction`` of their collection's changes. Counts are combined map-side."""
    counts = materialize(
        changes.groupBy(*DOCUMENT_KEY).agg(*to_aliased_columns(changes="count(*)"))
    )
    totals = counts.groupBy("collection").agg(
        *to_aliased_columns(collection_changes="sum(changes)")
    )
    return lookup(counts, totals, ["collection"], "inner").filter(
        f"changes >= {min_fraction} * collection_changes"
    )
