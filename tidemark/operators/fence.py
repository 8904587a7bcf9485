"""Keeping expensive derived columns computed once per row.

Catalyst pushes a filter below the projection that derives the columns it
tests, inlining the derived expressions into the filter.  For a costly
expression (parsing JSON, parsing a date) that evaluates it a second or third
time per row.  A filter cannot move below a generator whose output it reads,
so passing each row through ``inline(array(struct(...)))`` - a one-row
generator - keeps every expression above it evaluated exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged in content; later filters stay above its computed columns."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
