"""Top-k per group without sorting a whole group in one task.

Each group is a small fixed set named by configuration (a log, a link). For each, Spark's
ordered limit keeps the best ``k`` rows per partition and merges them, so a group of any size
is never gathered into one task; the ranked rows are then stacked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_col: str, groups: Sequence[str], k: int,
                    order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of each listed group under ``order``, with a 1-based ``rank``."""
    parts = []
    for g in groups:
        best = df.where(F.col(group_col) == g).orderBy(*order).limit(k)
        parts.append(best.withColumn(rank_col, F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order)).cast("int")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
