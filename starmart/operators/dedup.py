"""Last write wins: of several rows with one key, keep the one that arrived last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_col: str = "row_seq",
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the whole row with the greatest `order_col`.

    Implemented as `groupBy(key).agg(max_by(struct(row), order))`: the aggregate
    is computed partially on the map side, so a key holding a large share of
    the rows is reduced before the shuffle instead of landing whole in one task
    (as a `row_number()` window would). Rows equal in `order_col` must be
    copies, so ties cannot change the result. Keys may be expressions; they are
    only used for grouping, and the returned columns are those of `df`. Columns that
    are keys move once, not again in the row, and what follows by the same key needs
    no further shuffle.
    """
    cols = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names) if key_names else [f"__key{i}" for i in range(len(key_cols))]
    own = {k: n for k, n in zip(keys, names) if isinstance(k, str) and k in cols and k != order_col}
    grouped = df.groupBy(*[k.alias(n) for k, n in zip(key_cols, names)]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c not in own]), F.col(order_col)).alias("__row")
    )
    return grouped.select(*[F.col(own.get(c, f"__row.{c}")).alias(c) for c in cols])
