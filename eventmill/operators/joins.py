"""Joins whose cost stays bounded at scale.

* :func:`broadcast_if_small` broadcasts a side only after checking its row count,
  and falls back to a shuffle join beyond the bound.
* :func:`salted_left_join` spreads a key that owns a large share of the big side (a test
  account, a crawler) over several tasks. It reads either side once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000
DEFAULT_SALTS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for small tables and
    stops early for big ones.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def salted_left_join(
    big: DataFrame, small: DataFrame, key: str, spread_by: Sequence[str], salts: int = DEFAULT_SALTS
) -> DataFrame:
    """``big LEFT JOIN small USING (key)`` for keys that may own a large share of ``big``.

    ``small`` must have at most one row per key. Each of its rows is repeated for every salt,
    and the columns ``spread_by`` of ``big`` deal a key's rows to the salts.
    """
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return big.withColumn("_salt", salt).join(copies, [key, "_salt"], "left").drop("_salt")
