"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group: a hot group never ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order``; adds an int rank column."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
