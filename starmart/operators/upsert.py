"""Keyed upsert of DataFrames: insert new keys, replace existing rows whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key is not among the others'; a null key equals a null key."""
    taken = others.select(*[F.col(k).alias(f"taken {k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"taken {k}")) for k in keys]
    return rows.join(taken, same, "left_anti")


def keyed_upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    order_col: str | None = None,
) -> DataFrame:
    """Every delta row plus every target row whose key is not in the delta.

    A replaced row takes all its values from the delta, nulls included. The
    delta must hold one row per key (see `latest_by_key`). With `order_col`, a
    delta row replaces a target row only when its order value is not smaller,
    so replaying an older batch changes nothing.

    The plan is an anti join and a union: the target is never collected, and
    Spark broadcasts the delta keys only when its statistics say they are small.
    """
    keys = list(keys)
    cols = target.columns
    delta = delta.select(*cols)
    if order_col is None:
        return without_keys(target, delta, keys).unionByName(delta)
    t = target.alias("t")
    d = delta.alias("d")
    # A delta row loses when the target holds the same key with a newer order.
    newer = [F.col(f"t.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys] + [
        F.col(f"t.{order_col}") > F.col(f"d.{order_col}")
    ]
    winners = d.join(t, newer, "left_anti").select(*[F.col(f"d.{c}").alias(c) for c in cols])
    return without_keys(target, winners, keys).unionByName(winners)
