"""Keyed upserts of small tables, without a transactional table format.

The merged table is written as a new version (see ``TableStore``), so an
interrupted merge leaves the previous version readable and a replayed merge
of the same rows gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: str, right: str, keys: Sequence[str]):
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond


def upsert(existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``updates``, plus all of ``updates``.

    Keys match NULL-safely, so a NULL key (an unknown payment code) is a key
    like any other.  Spark plans the NULL-safe match as an equi-join.
    """
    if existing is None:
        return updates
    kept = existing.alias("_e").join(
        updates.select(*keys).alias("_u"), null_safe_match("_e", "_u", keys), "left_anti"
    ).select("_e.*")
    return kept.unionByName(updates.select(*existing.columns))
