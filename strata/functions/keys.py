"""Deterministic row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"


def surrogate_key(*cols: str | Column) -> Column:
    """A 60-bit key from the grain columns: the first 15 hex digits of the MD5 of their text.

    The key depends only on the values, never on partitioning, so reruns and
    merges give every group the same key.  Each value is cast to text, NULL
    becomes ``<null>`` and the parts are joined with ``|``.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
