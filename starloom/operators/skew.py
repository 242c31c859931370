"""Join and grouping helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import quoted
from starloom.operators.frames import with_columns

# Minimum number of right-side rows for a key to be worth salting across tasks.
_LARGE_FAN_OUT = 100


def forget_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the partitioning on ``keys`` from the optimizer without changing the data. See ``lookup`` for why."""
    return with_columns(
        rows, **{key: f"element_at(array({quoted(key)}), 1)" for key in keys}
    )


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``summary`` aggregated by those keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate already partitioned by the keys would prevent that, so
    both partitionings are hidden. The summary is still broadcast whenever Spark measures it as small.
    """
    return forget_partitioning(
        rows.join(forget_partitioning(summary, keys), list(keys), how), keys
    )


def left_join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join to a right side that may have skewed keys.

    AQE cannot split the right side of a left join, but it can split either side of an inner join. Matched rows
    therefore come from an inner join, and unmatched rows from an anti join against the right side's distinct keys.
    """
    matched = lookup(forget_partitioning(left, keys), right, keys, "inner")
    unmatched = lookup(
        left, right.select(*map(quoted, keys)).distinct(), keys, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other. The result keeps the left side's key columns."""
    aliases = {key: f"right.{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those in groups of at most ``max_rows`` and those in larger groups (None if there are none).

    The first DataFrame is safe to collect into one array or window per group.
    """
    oversized = rows.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count")
    if oversized.isEmpty():
        return rows, None
    return lookup(rows, oversized, keys, "left_anti"), lookup(
        rows, oversized, keys, "left_semi"
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to ``repartition`` stops Spark from coalescing inputs that are small but expensive to process.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_salts: int = 16
) -> DataFrame:
    """Inner-join on keys whose output can far exceed their input, a form of skew that AQE does not detect.

    For keys with many right rows, the left rows are salted across tasks and the right rows are replicated per salt.
    Spark ignores that replication when choosing a side to broadcast, so this forces a sort-merge join, which can spill.
    """
    salted_left, replicated_right = salt_repeated_keys(
        left, right, [(key, key) for key in keys], "salt", _LARGE_FAN_OUT, num_salts
    )
    repartitioned_left = salted_left.repartition(
        get_shuffle_partitions(left), *keys, "salt"
    )
    return repartitioned_left.join(
        replicated_right.hint("merge"), [*keys, "salt"]
    ).drop("salt")


def salt_repeated_keys(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    salt_column: str,
    min_key_count: int,
    num_salts: int = 64,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` as an extra join key to both sides of a join on the (left, right) ``key_pairs``.

    A key with at least ``min_key_count`` right rows fans out its left rows, which AQE does not detect. Those left rows
    are distributed across the salts, and only the right rows of such keys are replicated for each salt.
    """
    left_keys, right_keys = map(list, zip(*key_pairs))
    hot_keys = (
        right.groupBy(*map(quoted, right_keys))
        .count()
        .filter(f"count >= {min_key_count}")
    )
    left = lookup(left, hot_keys.toDF(*left_keys, salt_column), left_keys)
    right = lookup(right, hot_keys.toDF(*right_keys, salt_column), right_keys)
    salts_per_key = f"if({quoted(salt_column)} IS NULL, 1, {num_salts})"
    salted_left = with_columns(left, **{salt_column: f"pmod(hash(*), {salts_per_key})"})
    return salted_left, with_columns(
        right, **{salt_column: f"explode(sequence(0, {salts_per_key} - 1))"}
    )
