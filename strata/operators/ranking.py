"""Sorting, top-k and latest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort on one or more keys (ascending puts NULLs first, descending last)."""
    return df.orderBy(*order_by)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; Spark plans it as a bounded top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def ranked_top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows with their rank 1..n.

    The limit runs first (a top-k per partition, then a merge of at most
    ``n`` rows per partition), so the ranking window only sees ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group with their rank 1..n.

    Spark keeps only the ``n`` best rows per group in each map task before
    the shuffle (a group limit), so a large group does not move whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, where: Column | None = None) -> DataFrame:
    """The row with the greatest ``order_col`` per key, among rows matching ``where``."""
    rows = df if where is None else df.filter(where)
    others = [c for c in rows.columns if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_w"))
        .select(*keys, "_w.*")
    )
