"""Small plan-shaping helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave
    the join strategy to the planner (shuffle join with adaptive skew split)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate to the driver as a dict (a bounded result)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def full_outer_by_parts(left: DataFrame, right: DataFrame, key: str, left_keys: DataFrame | None = None) -> DataFrame:
    """Full outer equi-join written as a left outer join plus the unmatched
    right rows.

    Adaptive skew splitting covers left outer joins but not full outer ones;
    the unmatched right rows come from an anti join against the distinct left
    keys, which partial aggregation shrinks before the shuffle. The key column
    is taken from whichever side has it, as in a USING join.

    ``left_keys`` is a table that holds the keys of ``left`` in its column ``key``,
    where one is at hand that is cheaper to read. Both joins read the same right
    rows, those with a key, so these are shuffled once.
    """
    keyed = right.where(F.col(key).isNotNull())
    matched = left.join(keyed, key, "left")
    keys = (left if left_keys is None else left_keys).select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = keyed.join(keys, key, "left_anti").unionByName(right.where(F.col(key).isNull()))
    return matched.unionByName(unmatched, allowMissingColumns=True)
